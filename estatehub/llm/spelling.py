"""Group rare spelling variants of a word under its frequent, canonical form.

Word pairs at edit distance 1 are found by composing the vocabulary's minimal acceptor with a
single-edit transducer and then with the acceptor again. No task holds the full automaton. A single
edit leaves either the first or the second half of the shorter word unchanged, so the automaton is
partitioned by length and unchanged half. Each partition has its own initial states, from which the
remaining halves are accepted, and oversized partitions are split recursively. Every pair is
accepted from exactly one initial state.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.llm.automata import Acceptor, find_one_edit_pairs
from estatehub.llm.staging import StepWriter, staged_steps
from estatehub.llm.texts import whole
from estatehub.operators.graphs import roots
from estatehub.operators.joins import lookup
from estatehub.storage.folders import scratch_folder

# ASCII letters, and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 6, 5
# A canonical form must be at least this many times as frequent as its variant.
DOMINANCE_RATIO = 5
WORDS_PER_PARTITION = 20_000
# Once its acceptor exceeds this many states, a task starts a new one for the next partition.
STATES_PER_ACCEPTOR = 100_000
PAIRS_PER_BATCH = 50_000
_PAIR_SCHEMA = pa.schema(
    {"a": pa.string(), "n_a": pa.int64(), "b": pa.string(), "n_b": pa.int64()}
)


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least `min_length` `letters`.

    Only A-Z are lowercased. Null texts yield no words, and duplicate rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        whole("text"), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    words = documents.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.when(words.word.rlike("[A-Z]"), lowercased).otherwise(words.word)
    )


def vocabulary(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets `min_length` and `min_count`, with its row count ``n``."""
    word_counts = words.filter(F.length("word") >= min_length).groupBy("word").count()
    return word_counts.toDF("word", "n").filter(F.col("n") >= min_count)


def _split_by_prefix_and_suffix(members: DataFrame) -> DataFrame:
    """Emit two rows per word: one keyed on the prefix of its ``middle``, and one on the suffix.

    ``middle`` is the substring not yet in the partition key. It starts after ``fixed`` characters
    and has length ``width`` in the partition's shorter words.
    """
    prefix_len = "int(width DIV 2)"
    suffix_len = "int(width - width DIV 2)"
    return members.selectExpr(
        "word",
        "n",
        f"""
        stack(2,
            xxhash64(part, 0, left(middle, {prefix_len})), substring(middle, {prefix_len} + 1),
            {suffix_len}, fixed + {prefix_len},
            xxhash64(part, 1, right(middle, {suffix_len})), left(middle, length(middle) - {suffix_len}),
            {prefix_len}, fixed
        ) AS (part, middle, width, fixed)
        """,
    )


def _partition_words(words: DataFrame, max_words: int, writer: StepWriter) -> DataFrame:
    """Partition words until each ``part`` has at most `max_words` or cannot be split further.

    An unsplittable partition has middles of one or two characters, so the alphabet bounds its size.
    """
    lengths = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) width"
    )
    pending = lengths.filter("width >= 0").selectExpr(
        "word", "n", "bigint(width) AS part", "word AS middle", "width", "0 AS fixed"
    )
    done = pending.filter("width < 2")
    pending = pending.filter("width >= 2")
    while True:
        members = _split_by_prefix_and_suffix(pending)
        sizes = members.filter("width >= 2").groupBy("part").count()
        oversized = writer.keep(sizes.filter(F.col("count") > max_words).select("part"))
        if oversized.isEmpty():
            return done.unionByName(members)
        done = done.unionByName(lookup(members, oversized, "part", "left_anti"))
        pending = writer.keep(lookup(members, oversized, "part", "left_semi"))


def _enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of single-edit pairs with schema `_PAIR_SCHEMA`.

    Input rows are (width, prefix, suffix, middle, count), sorted by the first three columns.
    """

    def iter_pairs() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        acceptor = Acceptor()
        for (width, prefix, suffix), members in itertools.groupby(
            rows, lambda row: row[:3]
        ):
            counts = {middle: n for *_, middle, n in members}
            if len(acceptor.arcs) > STATES_PER_ACCEPTOR:
                acceptor = Acceptor()
            if len(counts) > 1:
                for a, b in find_one_edit_pairs(
                    acceptor, counts, width, ends_word=not suffix
                ):
                    yield prefix + a + suffix, counts[a], prefix + b + suffix, counts[b]

    for pair_batch in itertools.batched(iter_pairs(), PAIRS_PER_BATCH):
        yield pa.record_batch(list(zip(*pair_batch)), _PAIR_SCHEMA)


def find_single_edit_pairs(
    words: DataFrame, writer: StepWriter, max_words: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Return ``a``, ``n_a``, ``b`` and ``n_b`` once for each pair of words at edit distance 1.

    `words` should already be materialized.
    """
    members = _partition_words(words, max_words, writer).repartition("part")
    segments_df = members.selectExpr(
        "width",
        "left(word, fixed) AS prefix",
        "substring(word, fixed + length(middle) + 1) AS suffix",
        "middle",
        "n",
    )
    sorted_df = segments_df.sortWithinPartitions("prefix", "suffix", "width")
    return sorted_df.mapInArrow(
        _enumerate_pairs, "a string, n_a bigint, b string, n_b bigint"
    )


def group_variants(
    words: DataFrame,
    dominance_ratio: float = DOMINANCE_RATIO,
    max_words: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for a `vocabulary`.

    ``n_near`` counts neighbours: words that differ by one inserted, deleted or substituted code
    point. The most frequent neighbour, with ties broken in code point order, becomes the word's
    ``form`` if its count ``form_n`` is at least `dominance_ratio` times ``n``. Otherwise both are
    null. ``root`` is found by following ``form`` transitively, and is the word itself if it has no
    form.

    Counts of duplicate words are summed. Null words and words without a positive count are dropped.
    `max_words` limits how many words a task holds at once and does not affect the result.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "forms would run in circles unless they are more frequent than variants"
        )
    word_counts = words.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    with staged_steps(words) as writer, scratch_folder(words.sparkSession) as scratch:
        word_counts = writer.keep(word_counts.filter("word IS NOT NULL AND n > 0"))
        neighbours = find_single_edit_pairs(word_counts, writer, max_words).selectExpr(
            "stack(2, a, b, n_b, b, a, n_a) AS (word, form, form_n)"
        )
        best_neighbours = neighbours.groupBy("word").agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-form_n, form, form_n)) AS best"),
        )
        is_variant = F.col("best.form_n") >= dominance_ratio * F.col("n")
        forms_df = word_counts.join(best_neighbours, "word", "left").select(
            "word",
            "n",
            F.expr("coalesce(n_near, 0) AS n_near"),
            *(
                F.when(is_variant, F.col("best")[name]).alias(name)
                for name in ("form", "form_n")
            ),
        )
        forms_df = writer.keep(forms_df)
        rooted_df = forms_df.join(roots(forms_df, "word", "form", scratch), "word")
        return writer.result(
            rooted_df.selectExpr(
                "word", "form", "root_id AS root", "n", "n_near", "form_n"
            )
        )
