"""Multinomial naive Bayes. The model is a DataFrame, so the vocabulary size is unbounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.operators.joins import lookup
from estatehub.operators.ranking import first_per_key
from estatehub.storage.folders import Folder

SMOOTHING = 0.5


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in fixed point, so that sums and ties do not depend on row order."""
    return (1e6 * F.ln(value)).cast("long")


def suggest_labels(training_df: DataFrame, df: DataFrame, scratch: Folder) -> DataFrame:
    """Train on ``text`` and ``label`` in `training_df`, and add predictions to `df` as ``suggested``.

    Only labels that share a word with a text are scored. A text with no known words falls back to
    the most frequent label, which is null only if the training set is empty.
    """
    # Append a null token to every example; its counts give the label priors.
    tokens = F.explode(F.array_append(_words("text"), None)).alias("word")
    counts = scratch.keep(
        training_df.select("label", tokens).groupBy("word", "label").count()
    )
    vocab_size, most_frequent_label = counts.selectExpr(
        "count(DISTINCT word)",
        "min_by(label, struct(-count, label)) FILTER (WHERE word IS NULL)",
    ).first()
    token_count = F.expr("sum(IF(word IS NULL, 0, count))")
    label_stats = counts.groupBy("label").agg(
        _fixed_point_log(F.expr("sum(IF(word IS NULL, count, 0))")).alias("prior"),
        _fixed_point_log(token_count / SMOOTHING + vocab_size).alias("cost_per_word"),
    )
    weights = counts.select(
        "word",
        "label",
        _fixed_point_log(1 + F.col("count") / SMOOTHING).alias("weight"),
    )

    # Score each distinct text once, and key its tokens by hash to avoid shuffling the full text.
    hashed = df.withColumn("text_id", F.unhex(F.sha2("text", 256)))
    evidence = (
        hashed.select("text_id", "text")
        .distinct()
        .withColumn("length", F.size(_words("text")))
        .select("text_id", "length", F.explode(_words("text")).alias("word"))
        .join(weights, "word")
        .groupBy("text_id", "length", "label")
        .agg(F.sum("weight").alias("evidence"))
    )
    score = F.expr("prior + evidence - length * cost_per_word")
    candidates = lookup(evidence, label_stats, "label", "inner")
    predictions = first_per_key(candidates, ["text_id"], score.desc(), "label")
    return (
        lookup(
            hashed, predictions.selectExpr("text_id", "label AS suggested"), "text_id"
        )
        .withColumn("suggested", F.coalesce("suggested", F.lit(most_frequent_label)))
        .drop("text_id")
    )
