"""Tests for the quality, toxicity and language classifiers. All texts and languages are synthetic."""

import itertools
import math
import re

import numpy as np
import pytest

from estatehub.llm import language, toxicity
from estatehub.llm.corpus import SCHEMAS
from estatehub.llm.language import LanguageModel
from estatehub.llm.quality import CHARACTER_CLASSES, QualityModel
from estatehub.llm.toxicity import ToxicityChain
from tests.llm.support import documents, prose, to_string_array, with_clashing_columns
from tests.support import frame, values

OTHER_SYLLABLES = "gwy ddo llaeth ô fyn chwa rhi wŷr".split()


def good_line(seed) -> str:
    return f"{prose(seed, 30).capitalize()}."


def bad_line(seed) -> str:
    words = prose(seed, 30).split()
    variants = ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * 30)]
    return variants[len(words[1]) % 3]


@pytest.fixture(scope="module")
def quality():
    is_good = np.arange(300) % 3 > 0
    line_factories = (good_line if good else bad_line for good in is_good)
    texts = (
        "\n".join(make_line(f"{n} {k}") for k in range(1 + n % 5))
        for n, make_line in enumerate(line_factories)
    )
    return QualityModel.from_examples(to_string_array(texts), is_good)


def test_quality_is_length_weighted_mean_of_line_marginals(quality):
    lines = [*map(good_line, "abc"), *map(bad_line, "defg"), *map(good_line, "hij")]
    (result,) = quality.assess_array(to_string_array(["\n\n".join(lines)])).to_pylist()
    assert [score > 0.5 for score in result["line_scores"]] == [True] * 3 + [
        False
    ] * 4 + [True] * 3
    mean = np.average(result["line_scores"], weights=list(map(len, lines)))
    assert result["score"] == pytest.approx(mean)


def test_quality_scores_full_text_independently_of_batch(quality):
    mixed_text = "\n".join([*map(good_line, range(500)), *map(bad_line, range(500))])
    texts = [good_line(1), mixed_text, "", bad_line(2), " \n "]
    batch_scores = (
        quality.assess_array(to_string_array(texts)).field("score").to_pylist()
    )
    assert [round(score * 2) for score in batch_scores] == [2, 1, 0, 0, 0]
    single_scores = [
        quality.assess_array(to_string_array([text])).field("score")[0].as_py()
        for text in texts
    ]
    assert batch_scores == pytest.approx(single_scores)


def reference_surface_features(line: str, lines: list[str]) -> list[float]:
    line_bytes = line.encode()
    words = re.findall(r"[^\W_]+", line.lower())
    counts = [
        sum(a == b for a, b in itertools.pairwise(words)),
        len(words) - len(set(words)),
        sum(len(word) <= 3 for word in words),
        sum(len(word) >= 20 for word in words),
    ]
    ratios = [
        sum(byte in char_class for byte in line_bytes) / len(line_bytes)
        for char_class in CHARACTER_CLASSES
    ]
    ratios = np.sqrt(ratios + [count / max(len(words), 1) for count in counts])
    log_length = math.log(1 + min(len(line), 1000), 1000)
    return [
        *ratios,
        *ratios * log_length,
        log_length,
        lines.count(line) > 1,
        line[-1] in '.?"',
    ]


def test_quality_matches_brute_force_sum_over_label_sequences(quality):
    lines = [good_line(1), "ÉN TO 12", bad_line(2), "?!", "ÉN TO 12", good_line(3)[:40]]
    surface = [reference_surface_features(line, lines) for line in lines]
    last = len(lines) - 1
    features = [
        [
            1,
            n == 0,
            n == last,
            *surface[n],
            *surface[max(n - 1, 0)],
            *surface[min(n + 1, last)],
        ]
        for n in range(len(lines))
    ]
    emissions = np.array(features) @ quality.field.weights
    label_sequences = np.array(list(itertools.product((0, 1), repeat=len(lines))))
    transitions = quality.field.transitions[
        label_sequences[:, :-1], label_sequences[:, 1:]
    ]
    potentials = np.exp(
        emissions[range(len(lines)), label_sequences].sum(axis=1)
        + transitions.sum(axis=1)
    )
    expected = np.average(
        potentials @ label_sequences / potentials.sum(), weights=list(map(len, lines))
    )
    (result,) = quality.assess_array(to_string_array(["\n".join(lines)])).to_pylist()
    assert result["score"] == pytest.approx(expected)


@pytest.fixture(scope="module")
def toxic_examples():
    rude = np.arange(600) % 7 == 0
    menacing = np.arange(600) % 11 == 0
    texts = (
        f"{prose(n, 60)} {int(rude[n]) * f'gronk{prose(n, 1)}'} {int(menacing[n]) * 'wibble'}"
        for n in range(600)
    )
    return to_string_array(texts), {
        "rude": rude,
        "menacing": menacing,
        "toxic": rude | menacing,
    }


def test_toxicity_categories_generalize_to_unseen_inflections(toxic_examples):
    chain = ToxicityChain.from_examples(*toxic_examples)
    texts = [
        f"{prose('new', 50)} {suffix}" for suffix in ("GRONKISH!", "wibble", "")
    ] + [""]
    predictions = chain.predict_array(to_string_array(texts)).to_pylist()
    flagged = [[name for name in row if row[name] > 0.5] for row in predictions]
    assert flagged == [["rude", "toxic"], ["menacing", "toxic"], [], []]
    assert (chain.links["toxic"].weights[-2:] > 0.5).all()


def test_discover_categories_recovers_categories_from_positive_examples(toxic_examples):
    texts, labels = toxic_examples
    categories = toxicity.discover_categories(texts, labels["toxic"], 2)
    assert sorted(name[:10] for name in categories) == ["like gronk", "like wibbl"]
    for name, mask in categories.items():
        assert (mask == labels["rude" if "gronk" in name else "menacing"]).mean() > 0.98


def test_toxicity_chain_matches_brute_force_term_counts(toxic_examples):
    chain = ToxicityChain.from_examples(*toxic_examples)
    for text in ("", f"Gronks, WIBBLE! {prose(1, 500)} wib gronk", prose(2, 40)):
        words, expected = [f"{word}$" for word in re.findall(r"\w+", text.lower())], {}
        length_norm = max(len(words) / 200, 1)
        for name, link in chain.links.items():
            terms = chain.terms.take(link.terms).to_pylist()
            counts = np.array(
                [sum(word.startswith(term) for word in words) for term in terms]
            )
            features = [
                1,
                math.log(length_norm),
                *(counts > 0),
                *np.log1p(counts / length_norm),
            ]
            expected[name] = 1 / (
                1 + math.exp(-link.weights @ [*features, *expected.values()])
            )
        assert chain.predict_array(to_string_array([text]))[0].as_py() == pytest.approx(
            expected
        )


def test_downstream_models_train_on_out_of_fold_predictions(
    toxic_examples, monkeypatch
):
    fit_calls, fit_link = [], toxicity._fit_link

    def spy_fit_link(counts, upstream_predictions, labels, train_mask):
        link = fit_link(counts, upstream_predictions, labels, train_mask)
        fit_calls.append(
            (
                list(upstream_predictions),
                train_mask,
                link.predict(counts, upstream_predictions),
            )
        )
        return link

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    ToxicityChain.from_examples(*toxic_examples, folds=3)
    (chained_feature,), _, _ = fit_calls[4]
    for _, is_train, predicted in fit_calls[1:4]:
        assert chained_feature[~is_train] == pytest.approx(predicted[~is_train])
    assert (sum(~is_train for _, is_train, _ in fit_calls[1:4]) == 1).all()


def test_classifiers_return_neutral_scores_without_labels(spark):
    docs = documents(spark, [(1, "Some text.")])
    labels = frame(spark, SCHEMAS["labels"])
    chain = ToxicityChain.fit(docs, labels, kinds=3)
    scores = (
        QualityModel.fit(docs, labels).assess("text")["score"],
        chain.predict("text")["toxic"],
    )
    assert tuple(docs.select(*scores).first()) == pytest.approx((0.5, 0.5))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [("aa", prose(n, 200)) for n in range(20)]
    rows += [("bb", prose(n, 200, OTHER_SYLLABLES)) for n in range(20)]
    rows += [(None, prose(1, 200)), ("cc", None), ("dd", "123")]
    return LanguageModel.fit(frame(spark, "lang string, text string", *rows))


def test_identifies_dominant_language_and_rejects_low_margin(languages):
    cases = {
        prose("x", 30).upper(): ("aa", False),
        prose("x", 30, OTHER_SYLLABLES): ("bb", False),
        prose("x", 2000) + prose("x", 20_000, OTHER_SYLLABLES): ("bb", False),
        "漢字": ("aa", True),
        "12 + 34": ("und", True),
        "": ("und", True),
    }
    results = languages.identify_array(
        to_string_array(cases), min_margin=0.005
    ).to_pylist()
    assert [(row["lang_pred"], row["rejected"]) for row in results] == list(
        cases.values()
    )
    assert all(
        0 <= row["score"] <= 1 and (row["score"] < 0.2) == row["rejected"]
        for row in results
    )
    assert list(languages.dictionaries) == ["aa", "bb"]


def test_language_margin_matches_per_dictionary_compression(languages):
    texts = [
        prose(n, 5 + 90 * n).upper() + prose(n, 300, OTHER_SYLLABLES) for n in range(12)
    ]
    for text, result in zip(
        texts, languages.identify_array(to_string_array(texts), 0.005).to_pylist()
    ):
        blocks = list(map(bytes, itertools.batched(text.lower().encode(), 4096)))
        (best_size, best_lang), (second_size, _) = sorted(
            (
                sum(
                    len(language._create_compressor(dictionary).compress(block))
                    for block in blocks
                ),
                name,
            )
            for name, dictionary in languages.dictionaries.items()
        )
        assert (result["lang_pred"], result["margin"]) == (
            best_lang,
            pytest.approx(1 - best_size / second_size),
        )


def test_language_model_trains_when_all_texts_are_long(spark):
    syllables_by_lang = {
        "aa": "ka lo mi ren".split(),
        "bb": OTHER_SYLLABLES,
        "cc": list("𐌰𐌱𐌲𐌳𐌴𐌵"),
    }
    rows = [
        (lang, "0" * 60_000 + prose(1, 20_000, syllables))
        for lang, syllables in syllables_by_lang.items()
    ]
    model = LanguageModel.fit(frame(spark, "lang string, text string", *rows))
    unseen_texts = to_string_array(
        prose("x", 50, syllables) for syllables in syllables_by_lang.values()
    )
    results = model.identify_array(unseen_texts, 0.005).to_pylist()
    assert [(row["lang_pred"], row["rejected"]) for row in results] == [
        (n, False) for n in syllables_by_lang
    ]


def test_single_language_model_uses_baseline_and_empty_model_rejects_all(languages):
    text = to_string_array([prose("x", 50)])
    for known_langs, expected in [(["aa"], ("aa", False)), ([], ("und", True))]:
        model = LanguageModel(
            {name: languages.dictionaries[name] for name in known_langs}
        )
        (row,) = model.identify_array(text, 0.005).to_pylist()
        assert (row["lang_pred"], row["rejected"]) == expected


def test_drop_unidentified_removes_rejected_rows_and_preserves_columns(
    spark, languages
):
    docs = with_clashing_columns(
        documents(spark, [(1, prose(1, 40)), (2, None), (3, "?!")])
    )
    assert values(language.drop_unidentified(docs, languages)) == values(
        docs.filter("doc_id = 1")
    )


def test_language_identification_handles_invalid_utf8(spark, languages):
    malformed_df = spark.sql(
        f"SELECT concat(string(X'FFC3'), '{prose(1, 40)}') AS text"
    )
    assert (
        malformed_df.select(languages.identify("text")["lang_pred"]).first()[0] == "aa"
    )
