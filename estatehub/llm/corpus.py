"""Corpus table readers, the train/holdout split, and sampling for model training."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatehub.session import configure, tune_shuffle_partitions
from estatehub.storage.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
FOLDS, HELD_OUT_FOLD = 4, 2
# Maximum fraction of a sample's byte budget that a single text may use.
MAX_TEXT_FRACTION = 0.05
NUM_EXCERPTS = 16


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from `input_dir` and tune shuffle partitions for its size."""
    location = Folder(configure(spark), input_dir) / f"{name}.parquet"
    tune_shuffle_partitions(spark, location.size())
    return spark.read.schema(SCHEMAS[name]).parquet(location.path)


def held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout set. Null IDs are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def version() -> Column:
    """Identify a document by ``doc_id`` and text hash, since IDs may be duplicated or null."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("version")


def excerpt_long_text(text_col: str, max_bytes: int) -> Column:
    """Shorten text to fit the per-text size limit of a `bounded_sample` of `max_bytes`.

    Oversized text is replaced with `NUM_EXCERPTS` excerpts, evenly spaced from start to end.
    """
    max_text_bytes = int(max_bytes * MAX_TEXT_FRACTION)
    valid_text = F.make_valid_utf8(text_col)
    # Allow for up to four bytes per character and a space after each excerpt.
    excerpt_length = (max_text_bytes // NUM_EXCERPTS - 1) // 4
    max_offset = F.length(valid_text).cast("bigint") - excerpt_length
    starts = (
        (max_offset * i / (NUM_EXCERPTS - 1)).cast("int") + 1
        for i in range(NUM_EXCERPTS)
    )
    excerpts = F.concat_ws(
        " ", *(F.substring(valid_text, start, excerpt_length) for start in starts)
    )
    return F.when(F.octet_length(text_col) > max_text_bytes, excerpts).otherwise(
        F.col(text_col)
    )


def bounded_sample(
    df: DataFrame,
    text_col: str,
    max_rows: int,
    max_bytes: int,
    group_cols: Sequence[str] = (),
) -> pa.Table:
    """Sample up to `max_rows` distinct rows and `max_bytes` of text per `group_cols` group.

    Rows are selected by content hash, so the sample does not depend on partitioning. Selection
    uses only hashes and sizes, so only the sampled texts are shuffled. Texts larger than
    `MAX_TEXT_FRACTION` of `max_bytes` are excluded; apply `excerpt_long_text` first to keep them.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(*df.columns))
    sizes_df = hashed_df.select(
        *group_cols, "_draw", F.octet_length(text_col).alias("_bytes")
    )
    sizes_df = sizes_df.filter(F.col("_bytes") <= max_bytes * MAX_TEXT_FRACTION)
    if group_cols:
        # Keep one row in each of `max_rows` hash buckets per group to avoid skew from large groups.
        buckets = sizes_df.groupBy(*group_cols, F.pmod("_draw", max_rows))
        candidates_df = buckets.agg(
            F.min("_draw").alias("_draw"), F.min_by("_bytes", "_draw").alias("_bytes")
        )
    else:
        candidates_df = sizes_df.distinct().orderBy("_draw").limit(max_rows)
    cumulative_bytes = F.sum("_bytes").over(
        Window.partitionBy(*group_cols).orderBy("_draw")
    )
    selected_df = candidates_df.withColumn("_so_far", cumulative_bytes).filter(
        F.col("_so_far") <= max_bytes
    )
    sample_df = hashed_df.join(
        F.broadcast(selected_df.select("_draw")), "_draw", "left_semi"
    ).distinct()
    return sample_df.toArrow().sort_by("_draw").drop_columns("_draw")


def labelled_sample(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> pa.Table:
    """Return a `bounded_sample` of ``text`` with the binary label columns `label_cols`.

    Conflicting labels for a document resolve to the maximum. Rows with null labels or text are
    dropped, and oversized text is shortened with `excerpt_long_text`.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        *(F.max(name).cast("int").alias(name) for name in label_cols)
    )
    matched_df = doc_labels_df.dropna().join(
        documents_df.select("doc_id").distinct(), "doc_id"
    )
    selected_df = matched_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    examples_df = documents_df.select("doc_id", "text").join(
        F.broadcast(selected_df), "doc_id"
    )
    examples_df = examples_df.drop("doc_id").withColumn(
        "text", excerpt_long_text("text", max_bytes)
    )
    return bounded_sample(examples_df, "text", max_rows, max_bytes)
