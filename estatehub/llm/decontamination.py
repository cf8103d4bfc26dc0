"""Detect benchmark contamination in training documents with BM25 retrieval and exact overlap checks.

Benchmark items are indexed by word bigrams. Each passage of each document is used as a query, and
block-max WAND retrieves all items that score above their threshold. Each candidate is verified by
measuring how much of its question and answer appears around the passage. Matching ignores case and
punctuation. The corpus is never shuffled: the index is sent to the executors in bounded-size shards.

Every item is indexed: single-word items are indexed as unigrams, and in scripts written without
spaces each character is treated as a word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.llm.staging import StepWriter, staged_steps
from estatehub.llm.texts import (
    TokenizedTexts,
    sizes_to_offsets,
    map_text_batches,
    whole,
    tokenize_words,
)
from estatehub.llm.wand import BlockMaxIndex
from estatehub.operators.joins import lookup

# BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
# Passages overlap by more than `EXCERPT_WORDS`, so every excerpt fits within a single passage.
PASSAGE_WORDS, PASSAGE_STRIDE = 64, 48
# An item's word counts as matched if it is part of an n-gram of this size shared with the document.
NGRAM_SIZE = 5
# An item has leaked if at least this fraction of both its question and its answer is matched,
MIN_OVERLAP = 0.6
# or if this many consecutive words are matched.
EXCERPT_WORDS = 13
# An item's threshold is this fraction of its lowest excerpt score, to tolerate edits.
THRESHOLD_RATIO = 0.75
# Impact scores are scaled so that every item has this same integer threshold.
THRESHOLD = 2**20
MAX_INDEX_WORDS = 1_000_000
# Matches one character, plus combining marks, from a script written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)

LEAKS_SCHEMA = """array<struct<
    item_id bigint, bm25 double, question_overlap double, answer_overlap double, is_short boolean
>>"""


class Leak(NamedTuple):
    item_id: int | None
    bm25: float
    question_overlap: float
    answer_overlap: float
    is_short: bool

    @property
    def strength(self) -> tuple[float, float]:
        return self.question_overlap + self.answer_overlap, self.bm25


def split_question_answer(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` columns.

    The answer starts after the last question mark that is followed by more text. An item without
    one is treated as a completion task, and its second half becomes the answer.
    """
    items = benchmark_df.select(
        "item_id", F.split(F.trim(whole("text")), r"\s+").alias("chunks")
    )
    is_question_end = "endswith(chunk, '?') AND n + 1 < size(chunks)"
    question_ends = (
        f"transform(chunks, (chunk, n) -> IF({is_question_end}, n + 1, NULL))"
    )
    split_index = f"coalesce(array_max({question_ends}), int(size(chunks) / 2))"
    return items.selectExpr("*", f"{split_index} AS cut").selectExpr(
        "item_id",
        "array_join(slice(chunks, 1, cut), ' ') AS question",
        "array_join(slice(chunks, cut + 1, size(chunks)), ' ') AS answer",
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    words = tokenize_words(texts, alone=UNSPACED_SCRIPT_PATTERN)
    return pa.ListArray.from_arrays(words.offsets, words.vocabulary.take(words.ids))


def _leaks_to_arrow(leaks_by_text: list[list[Leak]]) -> pa.ListArray:
    fields = zip(
        Leak._fields, [pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.bool_()]
    )
    return pa.array(leaks_by_text, pa.list_(pa.struct(fields)))


def _with_bm25_weights(items: DataFrame, num_items: int, total_terms: int) -> DataFrame:
    """Add a ``weights`` array with the BM25 weight of each of the item's ``size`` terms, in order."""
    bigrams = (
        "transform(sequence(1, size), n -> concat_ws(' ', words[n - 1], get(words, n)))"
    )
    postings_df = (
        items.selectExpr("item", "size", f"posexplode({bigrams}) AS (place, term)")
        .groupBy("item", "size", "term")
        .agg(F.collect_list("place").alias("places"))
    )
    idf_df = postings_df.groupBy("term").agg(
        F.expr(f"ln(1 + ({num_items} - count(*) + 0.5D) / (count(*) + 0.5D)) AS idf")
    )
    length_norm = K1 * (1 - B + B * F.col("size") / (total_terms / num_items))
    weight = (
        F.col("idf") * F.size("places") * (K1 + 1) / (F.size("places") + length_norm)
    )
    weights_df = (
        lookup(postings_df, idf_df, "term", "inner")
        .select("item", F.explode("places").alias("place"), weight.alias("weight"))
        .groupBy("item")
        .agg(
            F.expr("sort_array(collect_list(struct(place, weight))).weight AS weights")
        )
    )
    return items.join(weights_df, "item")


class ItemIndex:
    """Inverted index over one shard of benchmark items, used to retrieve and verify candidates."""

    def __init__(self, items: pa.Table):
        items = items.sort_by([("item_id", "ascending"), ("item", "ascending")])
        self.item_ids = items["item_id"].to_pylist()
        self.question_words = items["question_words"].to_numpy()
        words = items["words"].combine_chunks()
        encoded = words.flatten().dictionary_encode()
        offsets = sizes_to_offsets(words.value_lengths().to_numpy())
        self.words = TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )

        item_idx, ids = self.words.owners, self.words.ids
        is_unigram = (self.words.counts == 1)[item_idx]
        positions = np.flatnonzero(
            np.append(item_idx[:-1] == item_idx[1:], False)[: len(ids)] | is_unigram
        )
        self.single_words = np.unique(ids[is_unigram])
        next_ids = np.where(is_unigram, -1, np.roll(ids, -1))[positions]
        self.pairs, term = np.unique(
            self._pairs(ids[positions], next_ids), return_inverse=True
        )
        item = item_idx[positions]
        weight = items["weights"].combine_chunks().flatten().to_numpy()
        starts = sizes_to_offsets(items["size"].to_numpy())[:-1]
        min_scores = map(
            _min_excerpt_score, np.split(term, starts)[1:], np.split(weight, starts)[1:]
        )
        self.unit = THRESHOLD_RATIO * np.fromiter(min_scores, float) / THRESHOLD
        _, unique_idx = np.unique(item * len(self.pairs) + term, return_index=True)
        impact = np.ceil(weight / self.unit[item]).astype(np.int64)
        self.postings = BlockMaxIndex(
            term[unique_idx], item[unique_idx], impact[unique_idx]
        )

    def _pairs(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        """Encode each bigram as an integer key. Unigrams use -1 as the second word ID."""
        return (
            first_ids.astype(np.int64) * (len(self.words.vocabulary) + 1) + second_ids
        )

    def leaks(self, text: Column | str) -> Column:
        return map_text_batches(self.leaks_array, text, LEAKS_SCHEMA)

    def leaks_array(self, texts: pa.Array) -> pa.ListArray:
        words = tokenize_words(texts, alone=UNSPACED_SCRIPT_PATTERN)
        vocab_mapping = pc.index_in(words.vocabulary, self.words.vocabulary).fill_null(
            -1
        )
        ids = vocab_mapping.to_numpy()[words.ids]
        passage_offsets = sizes_to_offsets(-(-words.counts // PASSAGE_STRIDE))
        hits = self.postings.search(
            *self._queries(words, ids, passage_offsets), THRESHOLD
        )
        doc_indices = np.searchsorted(passage_offsets, hits[:, 0], side="right") - 1

        best_leaks: list[dict[int, Leak]] = [{} for _ in range(len(texts))]
        for doc_idx, (passage, item, score) in zip(doc_indices.tolist(), hits.tolist()):
            doc_tokens = ids[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            start = (passage - passage_offsets[doc_idx]) * PASSAGE_STRIDE
            leak = self._verify(item, score, doc_tokens, start)
            if leak and (
                item not in best_leaks[doc_idx]
                or leak.strength > best_leaks[doc_idx][item].strength
            ):
                best_leaks[doc_idx][item] = leak
        return _leaks_to_arrow([list(leaks.values()) for leaks in best_leaks])

    def _queries(
        self, words: TokenizedTexts, ids: np.ndarray, passage_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (passage, term) pairs for the indexed terms in each passage."""
        doc_idx = words.owners
        positions = np.flatnonzero(
            (ids[:-1] >= 0) & (ids[1:] >= 0) & (doc_idx[:-1] == doc_idx[1:])
        )
        unigram_positions = np.flatnonzero(np.isin(ids, self.single_words))
        next_ids = np.append(ids[positions + 1], np.full(len(unigram_positions), -1))
        positions = np.append(positions, unigram_positions)
        term = pc.index_in(self._pairs(ids[positions], next_ids), pa.array(self.pairs))
        term = term.fill_null(-1).to_numpy()
        positions = positions[term >= 0]
        term = term[term >= 0]
        passage_idx, offset = np.divmod(
            positions - words.offsets[doc_idx[positions]], PASSAGE_STRIDE
        )
        num_terms = max(len(self.pairs), 1)
        keys = (passage_offsets[doc_idx[positions]] + passage_idx) * num_terms + term
        in_previous_passage = (passage_idx > 0) & (
            offset + 1 < PASSAGE_WORDS - PASSAGE_STRIDE
        )
        keys = np.sort(np.concatenate([keys, keys[in_previous_passage] - num_terms]))
        return np.divmod(keys[np.diff(keys, prepend=-1) != 0], num_terms)

    def _verify(
        self, item: int, score: int, doc_tokens: np.ndarray, start: int
    ) -> Leak | None:
        """Check the item's n-gram overlap with a passage extended by the item's length on each side."""
        item_tokens = self.words.ids[
            self.words.offsets[item] : self.words.offsets[item + 1]
        ]
        window = doc_tokens[
            max(start - len(item_tokens), 0) : start + PASSAGE_WORDS + len(item_tokens)
        ]
        ngram_size = min(NGRAM_SIZE, len(item_tokens))
        window_ngrams = set(_iter_ngrams(window, ngram_size))
        ngram_matches = [
            ngram in window_ngrams for ngram in _iter_ngrams(item_tokens, ngram_size)
        ]
        is_matched = np.convolve(ngram_matches, np.ones(ngram_size)) > 0
        parts = np.split(is_matched, [self.question_words[item]])
        overlaps = [float((part if len(part) else is_matched).mean()) for part in parts]
        has_excerpt = bytes([True] * (EXCERPT_WORDS - NGRAM_SIZE + 1)) in bytes(
            ngram_matches
        )
        if min(overlaps) < MIN_OVERLAP and not has_excerpt:
            return None
        bm25 = float(score * self.unit[item])
        return Leak(
            self.item_ids[item], bm25, *overlaps, is_short=ngram_size < NGRAM_SIZE
        )


def _iter_ngrams(ids: np.ndarray, size: int) -> Iterator[tuple[int, ...]]:
    words = ids.tolist()
    return zip(*(words[shift:] for shift in range(size)))


def _min_excerpt_score(term: np.ndarray, weight: np.ndarray) -> float:
    """Return an item's lowest score over `EXCERPT_WORDS`-word windows. Repeated terms count once."""
    windows = sliding_window_view(
        np.arange(len(term)), min(len(term), EXCERPT_WORDS - 1)
    )
    windows = np.take_along_axis(windows, np.argsort(term[windows], axis=1), axis=1)
    is_first_occurrence = np.diff(term[windows], axis=1, prepend=-1) != 0
    return (weight[windows] * is_first_occurrence).sum(axis=1).min()


def _build_indexes(
    items: DataFrame, index_words: int, steps: StepWriter
) -> Iterator[ItemIndex]:
    """Yield index shards of about `index_words` words each."""
    sized_df = items.filter("size(words) > 0").selectExpr(
        "*", "greatest(size(words) - 1, 1) AS size"
    )
    num_items, total_terms = sized_df.agg(F.count("*"), F.sum("size")).first()
    if num_items:
        weighted_df = steps.keep(_with_bm25_weights(sized_df, num_items, total_terms))
        num_shards = -(-total_terms // index_words)
        for shard in range(num_shards):
            yield ItemIndex(
                weighted_df.filter(
                    F.pmod(F.xxhash64("item"), num_shards) == shard
                ).toArrow()
            )


def _with_leaks(documents: DataFrame, items: DataFrame, index_words: int) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks``.

    If the items total more than `index_words` words, they are split into index shards that share
    the same BM25 statistics. All shards but one run as separate passes that persist only their matches.
    """
    rows_df = documents.select(F.struct("*").alias("row"), "text")
    digest = F.sha2(whole("text"), 256).alias("digest")
    token_cols = [
        map_text_batches(_tokenize, c, "array<string>").alias(c)
        for c in ("question", "answer")
    ]
    items = (
        items.select(F.col("item_id").cast("bigint"), *token_cols)
        .selectExpr(
            "item_id", "concat(question, answer) words", "size(question) question_words"
        )
        .distinct()
    )
    with staged_steps(documents) as steps:
        items = steps.keep(items.withColumn("item", F.monotonically_increasing_id()))
        leak_cols = (
            index.leaks("text").alias("leaks")
            for index in _build_indexes(items, index_words, steps)
        )
        leaks_df = rows_df.select(
            "row", digest, next(leak_cols, F.array().cast(LEAKS_SCHEMA).alias("leaks"))
        )
        shard_dfs = [
            steps.result(
                rows_df.select(digest, leak_col).filter("size(leaks) > 0"),
                runs_python=True,
            )
            for leak_col in leak_cols
        ]
    if not shard_dfs:
        return leaks_df.drop("digest")
    extra_leaks_df = functools.reduce(DataFrame.union, shard_dfs).groupBy("digest")
    extra_leaks_df = extra_leaks_df.agg(F.flatten(F.collect_set("leaks")).alias("more"))
    merged_df = lookup(leaks_df, extra_leaks_df, "digest")
    return merged_df.selectExpr(
        "row", "concat(leaks, coalesce(more, array())) AS leaks"
    )


def find_leaks(
    documents: DataFrame, items: DataFrame, index_words: int = MAX_INDEX_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: the `items` in its text, with scores and overlaps.

    `items` must have ``item_id``, ``question`` and ``answer`` columns. A complete item, or any
    `EXCERPT_WORDS` consecutive words of one, is guaranteed to be detected. An empty question or
    answer takes the overlap of the other. Duplicate items count once. An item with fewer than
    `NGRAM_SIZE` words must match in full, and its leak is flagged ``is_short`` because a common
    phrase can match by chance. Items with no words and null or empty texts never match.
    """
    leaks_df = _with_leaks(documents.select("doc_id", "text"), items, index_words)
    return leaks_df.select("row.doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    index_words: int = MAX_INDEX_WORDS,
    spare_short: bool = False,
) -> DataFrame:
    """Return the rows in which `find_leaks` detects no leaks, preserving all columns.

    If `spare_short` is set, leaks of short items are ignored.
    """
    is_clean = F.forall("leaks", lambda leak: leak["is_short"] & spare_short)
    return _with_leaks(documents, items, index_words).filter(is_clean).select("row.*")
