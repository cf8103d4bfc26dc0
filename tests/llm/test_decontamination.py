"""Tests for retrieval (against brute-force scoring) and leak detection, using synthetic items."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from estatehub.llm import decontamination
from estatehub.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from estatehub.llm.wand import BlockMaxIndex
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support import collect_dicts, frame, values

ITEM_SCHEMA = "item_id long, question string, answer string"
ITEMS = [(n, prose(f"q{n}", 10 + 5 * n), prose(f"a{n}", 10)) for n in range(30)]


@pytest.mark.parametrize("seed", range(8))
def test_block_max_wand_retrieves_exactly_the_items_above_the_threshold(seed):
    rng = np.random.default_rng(seed)
    term_mask = rng.random((40, 300)) < 0.8 / np.arange(1, 41)[:, None]
    term_mask[:, -1] = True
    impacts = term_mask * (1 + rng.pareto(2, term_mask.shape) * 10).astype(np.int64)
    queries = rng.random((200, 40)) < 0.2
    threshold = 10 + 12 * seed
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[term_mask])
    scores = queries @ impacts
    expected = [
        [*cell, scores[*cell]] for cell in np.argwhere(scores >= threshold).tolist()
    ]
    assert sorted(index.search(*np.nonzero(queries), threshold).tolist()) == expected
    assert expected


@pytest.mark.parametrize("index_words", [10**6, 1000], ids=["one index", "several"])
def test_finds_items_and_excerpts_at_any_position(spark, index_words):
    rng = random.Random(10)
    rows = edge_case_rows()
    expected = {}
    for n in range(300):
        item_id, question, answer = rng.choice(ITEMS)
        words = f"{question} {answer}".split()
        start = rng.randrange(len(words) - 12)
        size = [len(words), 13, 9][n % 3]
        leaked_text = " ".join(words[start : start + size] if n % 3 else words)
        rows.append(
            (n, f"{prose(n, n)} # {leaked_text.upper()}, #0 {prose(-n, n % 5 * 30)}")
        )
        if size >= 13:
            expected[n] = [item_id]
    rows.append((300, " ".join([prose("far", 30_000), *ITEMS[3][1:], *ITEMS[20][1:]])))
    items = frame(
        spark, ITEM_SCHEMA, *ITEMS, ITEMS[3], (40, None, None), (41, "?", "!")
    )
    docs = with_clashing_columns(documents(spark, rows))
    actual = values(find_leaks(docs, items, index_words), "doc_id", "leaks.item_id")
    assert len(actual) == len(rows)
    assert {doc_id: leaks for doc_id, leaks in actual if leaks} == expected | {
        300: [3, 20]
    }


def test_edited_item_requires_both_question_and_answer_overlap(spark):
    question, answer = (prose(seed, 12).split() for seed in "qa")
    edited_words = [*question[:6], "x", *question[7:], *answer[:5], "y", *answer[6:]]
    docs = documents(spark, enumerate(map(" ".join, [edited_words, question, answer])))
    items = frame(
        spark, ITEM_SCHEMA, *ITEMS, (None, " ".join(question), " ".join(answer))
    )
    (leak,), *other_leaks = [
        row["leaks"] for row in collect_dicts(find_leaks(docs, items).orderBy("doc_id"))
    ]
    assert (leak["question_overlap"], leak["answer_overlap"]) == pytest.approx(
        (11 / 12, 11 / 12)
    )
    assert other_leaks == [[], []]
    wide_df = with_clashing_columns(docs)
    assert values(drop_contaminated(wide_df, items)) == values(
        wide_df.filter("doc_id > 0")
    )
    assert drop_contaminated(wide_df, items.limit(0)).count() == 3


@pytest.mark.parametrize(
    "with_words", [False, True], ids=["alone", "beside items of many words"]
)
def test_finds_items_with_few_words_but_many_characters(spark, with_words):
    question = "山谷里的小河流向哪里？"
    answer = "它流向东边的大湖。"
    clauses = "春风，夏雨，秋月，冬雪，四季"
    items = [
        (50, question, answer),
        (51, "Kalomirentasvelor", "shipundraesquo"),
        (52, "小河", ""),
    ]
    cases = {
        f"他问{question}\n{answer[:-1]}然后走了": [50, 52],
        "so: KALOMIRENTASVELOR, shipundraesquo!": [51],
        f"{question}没有人知道。": [52],
        None: [],
    }
    if with_words:
        items += [*ITEMS, (53, clauses, "")]
        cases |= {clauses: [53], f"他说{clauses}很美": [53]}
        cases[" ".join([question, answer, *ITEMS[3][1:]] * 2)] = [3, 50, 52]
    docs = documents(spark, enumerate(cases))
    items = frame(spark, ITEM_SCHEMA, *items)
    actual = values(find_leaks(docs, items), "doc_id", "leaks.item_id")
    assert dict(actual) == dict(enumerate(cases.values()))
    assert values(drop_contaminated(docs, items), "doc_id") == [3]
    assert values(drop_contaminated(docs, items, spare_short=True), "doc_id") == [
        1,
        2,
        3,
    ]


def test_score_is_bm25_over_word_bigrams(spark):
    term_counts = [
        Counter(pairwise(f"{question} {answer}".split()))
        for _, question, answer in ITEMS
    ]
    k1, b = decontamination.K1, decontamination.B
    length_norm = k1 * (
        1
        - b
        + b
        * term_counts[2].total()
        / np.mean([counts.total() for counts in term_counts])
    )
    expected = 0
    for term, term_freq in term_counts[2].items():
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        expected += idf * term_freq * (k1 + 1) / (term_freq + length_norm)
    docs = documents(spark, [(1, " ".join(ITEMS[2][1:]))])
    leaks_df = find_leaks(docs, frame(spark, ITEM_SCHEMA, *ITEMS))
    assert values(leaks_df, "leaks[0].bm25") == pytest.approx([expected], rel=1e-4)


def test_splits_item_after_question_or_falls_back_to_midpoint(spark):
    texts = ["Who? Why so?\nBecause it is.", "one two three four?", "", None]
    items = split_question_answer(
        frame(spark, "item_id long, text string", *enumerate(texts))
    )
    assert [row[1:] for row in values(items)] == [
        ("Who? Why so?", "Because it is."),
        ("one two", "three four?"),
        ("", ""),
        ("", ""),
    ]


def reference_has_leak(text: str, question: str, answer: str) -> bool:
    """Return whether the text leaks the item, scanning it in full without passages or an index."""
    text_words, question_words, answer_words = (
        re.findall(r"\w+", part.lower()) for part in (text, question, answer)
    )
    item_words = question_words + answer_words

    def find_matched_positions(size: int) -> set[int]:
        ngrams = {tuple(text_words[i : i + size]) for i in range(len(text_words))}
        starts = (
            i
            for i in range(len(item_words) - size + 1)
            if tuple(item_words[i:][:size]) in ngrams
        )
        return {i + offset for i in starts for offset in range(size)}

    covered = find_matched_positions(min(5, len(item_words)))
    parts = filter(
        None, [range(len(question_words)), range(len(question_words), len(item_words))]
    )
    return bool(find_matched_positions(13)) or all(
        len(covered & {*part}) >= 0.6 * len(part) for part in parts
    )


def test_short_and_edited_item_recall_against_brute_force(spark):
    rng = random.Random(12)
    short_items = [
        (60, "Capital of Peru?", "Lima"),
        (61, "7391*4482?", "33126462"),
        (62, "", "kalo"),
    ]
    items = [*ITEMS[:8], *short_items, (63, "ka", "lo")]
    texts = []
    for n in range(240):
        words = " ".join(items[n % len(items)][1:]).split()
        noisy_words = ("x" if rng.random() < n // 60 * 0.04 else word for word in words)
        texts.append(" ".join([prose(n, n % 70), *noisy_words, prose(-n, 20)]))
    actual = find_leaks(
        documents(spark, enumerate(texts)), frame(spark, ITEM_SCHEMA, *items)
    )
    actual = values(
        actual.selectExpr("doc_id", "inline(leaks)"), "doc_id", "item_id", "is_short"
    )
    expected = {
        (n, item_id, item_id >= 60)
        for n, text in enumerate(texts)
        for item_id, *parts in items
        if reference_has_leak(text, *parts)
    }
    assert set(actual) <= expected and len(actual) >= 0.98 * len(expected)
    assert {leak for leak in expected if leak[2]} <= set(actual)
