"""Toxicity scoring with a classifier chain.

Each category has a logistic regression model whose features are a text's words and stems plus the
probabilities from the preceding models. Training uses out-of-fold probabilities, so that each
model learns how reliable its predecessors are on unseen texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from estatehub.llm.corpus import labelled_sample
from estatehub.llm.optimize import minimize
from estatehub.llm.texts import (
    TokenizedTexts,
    sizes_to_offsets,
    map_text_batches,
    concat_ranges,
    iter_batches,
    to_struct_array,
    tokenize_words,
)

# Minimum number of positive texts required to keep a discovered toxicity category.
MIN_TEXTS_PER_CATEGORY = 8
NMF_ITERATIONS = 200
# Word prefixes are also used as terms, so that inflected forms are counted together.
STEM_LENGTHS = (3, 4, 5, 6, 7)
TERMS_PER_MODEL = 160
# Minimum document frequency among positive texts, and minimum G statistic, to select a term.
MIN_SUPPORT, MIN_EVIDENCE = 3, 15.0
# Term density is the term count normalised to roughly this many words.
DENSITY_WORDS = 200
L2_PENALTY = 0.3


class TermCounts(NamedTuple):
    """A sparse document-term count matrix in COO format, plus the word count of each text."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words: np.ndarray


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words with an end marker, then their stems per length (null for shorter words)."""
    length = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater_equal(length, n), pc.utf8_slice_codeunits(vocabulary, 0, n), None
        )
        for n in STEM_LENGTHS
    )
    return [pc.binary_join_element_wise(vocabulary, "$", ""), *stems]


def _count(words: TokenizedTexts, terms: pa.Array) -> TermCounts:
    term_indices = pc.index_in(
        pa.concat_arrays(_extract_terms(words.vocabulary)), terms
    ).fill_null(-1)
    terms_by_word = term_indices.to_numpy().reshape(1 + len(STEM_LENGTHS), -1).T
    num_matches = (terms_by_word >= 0).sum(axis=1)
    term_ids = terms_by_word[terms_by_word >= 0][
        concat_ranges(sizes_to_offsets(num_matches)[words.ids], num_matches[words.ids])
    ]
    flat_indices = (
        np.repeat(words.owners, num_matches[words.ids]) * len(terms) + term_ids
    )
    unique_indices, count = np.unique(flat_indices, return_counts=True)
    columns = *np.divmod(unique_indices, max(len(terms), 1)), count
    return TermCounts(*(column.astype(np.int32) for column in columns), words.counts)


def _count_terms_batched(texts: pa.Array, terms: pa.Array) -> TermCounts:
    batch_counts, offset = [], 0
    for batch in iter_batches(texts):
        counts = _count(tokenize_words(batch), terms)
        batch_counts.append(counts._replace(text=counts.text + offset))
        offset += len(batch)
    return TermCounts(*map(np.concatenate, zip(*batch_counts)))


def _find_frequent_terms(positive_texts: pa.Array) -> pa.Array:
    vocabulary = pa.concat_arrays(
        [tokenize_words(batch).vocabulary for batch in iter_batches(positive_texts)]
    )
    terms = pa.concat_arrays(_extract_terms(vocabulary.unique())).drop_null().unique()
    support = np.bincount(
        _count_terms_batched(positive_texts, terms).term, minlength=len(terms)
    )
    return terms.filter(support >= MIN_SUPPORT)


def _select_discriminative_terms(
    counts: TermCounts, labels: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Select the terms most positively associated with the label in `rows`, by G statistic."""

    def log_likelihood(positive, total):
        class_counts = (positive, total - positive)
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(total, 1)) for n in class_counts
        )

    doc_freq = np.bincount(counts.term, rows[counts.text])
    pos_freq = np.bincount(counts.term, (rows & labels)[counts.text])
    num_texts = rows.sum()
    num_pos = (rows & labels).sum()
    gain = (
        log_likelihood(pos_freq, doc_freq)
        + log_likelihood(num_pos - pos_freq, num_texts - doc_freq)
        - log_likelihood(num_pos, num_texts)
    )
    g_statistic = (
        2
        * gain
        * (pos_freq * num_texts > doc_freq * num_pos)
        * (pos_freq >= MIN_SUPPORT)
    )
    top_terms = np.argsort(-g_statistic, kind="stable")[:TERMS_PER_MODEL]
    return np.sort(top_terms[g_statistic[top_terms] >= MIN_EVIDENCE])


def discover_categories(
    texts: pa.Array, is_positive: np.ndarray, count: int
) -> dict[str, np.ndarray]:
    """Return membership masks for up to `count` categories of positive texts, named by a top term.

    Topics come from non-negative matrix factorisation (NMF) of the discriminative term counts. A
    text belongs to a category if that topic has at least ``1 / count`` of its total topic weight.
    """
    terms = _find_frequent_terms(texts.filter(is_positive))
    counts = _count_terms_batched(texts, terms)
    selected_terms = _select_discriminative_terms(
        counts, is_positive, np.ones(len(texts), bool)
    )
    if not len(selected_terms):
        return {}
    matrix = np.log1p(_table(counts, selected_terms)[is_positive])
    rng = np.random.default_rng(0)
    loadings = rng.random((len(matrix), count))
    topics = rng.random((count, len(selected_terms)))
    for _ in range(NMF_ITERATIONS):
        topics *= (
            loadings.T @ matrix / np.maximum(loadings.T @ loadings @ topics, 1e-12)
        )
        loadings *= matrix @ topics.T / np.maximum(loadings @ topics @ topics.T, 1e-12)
    topic_weights = loadings * topics.sum(axis=1)
    categories = {}
    for topic, weight in zip(topics, topic_weights.T):
        in_category = np.zeros(len(texts), bool)
        in_category[is_positive] = (weight > 0) & (
            weight * count >= topic_weights.sum(axis=1)
        )
        top_terms = terms.take(selected_terms[topic >= 0.9 * topic.max()]).to_pylist()
        if in_category.sum() >= MIN_TEXTS_PER_CATEGORY:
            categories[f"like {max(top_terms, key=len).rstrip('$')}"] = in_category
    return categories


def _table(counts: TermCounts, terms: np.ndarray) -> np.ndarray:
    mask = np.isin(counts.term, terms)
    matrix = np.zeros((len(counts.words), len(terms)))
    matrix[counts.text[mask], np.searchsorted(terms, counts.term[mask])] = counts.count[
        mask
    ]
    return matrix


def _build_features(
    counts: TermCounts, terms: np.ndarray, earlier: Sequence[np.ndarray]
) -> np.ndarray:
    matrix = _table(counts, terms)
    length_norm = np.maximum(counts.words / DENSITY_WORDS, 1)[:, None]
    density = np.log1p(matrix / length_norm)
    return np.column_stack(
        [np.ones(len(matrix)), np.log(length_norm), matrix > 0, density, *earlier]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class CategoryClassifier(NamedTuple):
    """The logistic regression model for one category."""

    terms: np.ndarray
    weights: np.ndarray

    def predict(self, counts: TermCounts, earlier: Sequence[np.ndarray]) -> np.ndarray:
        return _sigmoid(_build_features(counts, self.terms, earlier) @ self.weights)


def _fit_link(
    counts: TermCounts,
    earlier: Sequence[np.ndarray],
    labels: np.ndarray,
    rows: np.ndarray,
) -> CategoryClassifier:
    """Select terms and fit weights, using only the training `rows` for both steps."""
    terms = _select_discriminative_terms(counts, labels, rows)
    features = _build_features(counts, terms, earlier)[rows]
    targets = labels[rows]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = np.logaddexp(0, logits).sum() - logits[targets].sum()
        return loss, (_sigmoid(logits) - targets) @ features

    return CategoryClassifier(terms, minimize(objective, features.shape[1], L2_PENALTY))


@dataclass(frozen=True)
class ToxicityChain:
    terms: pa.Array
    links: Mapping[str, CategoryClassifier]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        kinds: int = 0,
        max_documents: int = 8000,
        max_bytes: int = 24 * 2**20,
    ) -> ToxicityChain:
        """Fit the binary label columns `categories` in order, on a sample capped by both limits.

        For data annotated with only an overall label, up to `kinds` subcategories are discovered
        among the positives of the last category and prepended to the chain.
        Without labels, every predicted probability is 0.5.
        """
        sample = labelled_sample(
            documents, labels, categories, max_documents, max_bytes
        )
        texts = sample["text"].combine_chunks()
        annotated = {name: sample[name].to_numpy() > 0 for name in categories}
        discovered = (
            discover_categories(texts, annotated[categories[-1]], kinds)
            if kinds
            else {}
        )
        return cls.from_examples(texts, discovered | annotated)

    @classmethod
    def from_examples(
        cls, texts: pa.Array, labels: Mapping[str, np.ndarray], folds: int = 5
    ) -> ToxicityChain:
        terms = _find_frequent_terms(
            texts.filter(np.any(list(labels.values()), axis=0))
        )
        counts = _count_terms_batched(texts, terms)
        fold_ids = np.arange(len(texts)) % folds
        classifiers, previous_probs = {}, []
        for category, targets in labels.items():
            classifiers[category] = _fit_link(
                counts, previous_probs, targets, np.ones(len(texts), bool)
            )
            out_of_fold = np.empty(len(texts))
            for held_out in (fold_ids == n for n in range(folds)):
                classifier = _fit_link(counts, previous_probs, targets, ~held_out)
                out_of_fold[held_out] = classifier.predict(counts, previous_probs)[
                    held_out
                ]
            previous_probs.append(out_of_fold)
        used_terms = np.unique(
            np.concatenate([classifier.terms for classifier in classifiers.values()])
        )
        for category, classifier in classifiers.items():
            classifiers[category] = classifier._replace(
                terms=np.searchsorted(used_terms, classifier.terms)
            )
        return cls(terms.take(used_terms), classifiers)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null or empty text matches no terms."""
        fields = ", ".join(f"`{category}` double" for category in self.links)
        return map_text_batches(self.predict_array, text, f"struct<{fields}>")

    def predict_array(self, texts: pa.Array) -> pa.StructArray:
        counts = _count(tokenize_words(texts), self.terms)
        probabilities = {}
        for category, classifier in self.links.items():
            probabilities[category] = classifier.predict(
                counts, list(probabilities.values())
            )
        return to_struct_array(**probabilities)
