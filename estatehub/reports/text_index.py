"""Case-insensitive substring search that uses a trigram index to avoid full table scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.storage.folders import get_shared_scratch_dir
from estatehub.storage.store import Store
from estatehub.storage.tables import CommitMarker
from estatehub.streaming import views

NGRAM_LENGTH = 3


def contains(column: str, substring: str) -> Column:
    """Return whether the column contains the substring, ignoring case."""
    return F.lower(column).contains(F.lower(F.lit(substring)))


def _extract_trigrams(text: Column | str) -> Column:
    overlapping_pattern = F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}})).")
    return F.array_distinct(F.regexp_extract_all(F.lower(text), overlapping_pattern))


class TrigramIndex:
    """A table with a unique `key`, plus an inverted index from trigrams of `column` to keys."""

    def __init__(self, store: Store, name: str, key: str, column: str):
        self.key, self.column = key, column
        self.rows = store.bucketed(f"entities/search/{name}", [key])
        self.postings = store.bucketed(f"state/search/{name}", ["gram"], [key])

    def update(self, df: DataFrame, commit_marker: CommitMarker = None) -> TrigramIndex:
        """Sync the index with `df`, writing only the postings that were added or removed."""

        def build_postings(rows_df: DataFrame) -> DataFrame:
            return rows_df.select(
                F.explode(_extract_trigrams(self.column)).alias("gram"), self.key
            )

        views.index(
            self.postings, self.rows.sync(df, mark=commit_marker), build_postings
        )
        return self

    def containing(self, substring: str) -> DataFrame:
        """Return rows containing the substring, scanning only if it is shorter than a trigram.

        A match must contain every trigram of the substring, so only those posting lists are read.
        Rows in their intersection are then rechecked, since the trigrams may not be consecutive.
        """
        if len(substring) < NGRAM_LENGTH:
            return self.rows.read().filter(contains(self.column, substring))
        spark = self.rows.folder.spark
        trigrams = _extract_trigrams(F.lit(substring))
        trigrams_df = spark.range(1, numPartitions=1).select(
            F.explode(trigrams).alias("gram")
        )
        hit_counts_df = self.postings.read_for(trigrams_df).groupBy(self.key).count()
        candidate_keys_df = hit_counts_df.filter(
            F.col("count") == F.size(trigrams)
        ).select(self.key)
        candidates_df = self.rows.read_for(
            get_shared_scratch_dir(spark).keep(candidate_keys_df)
        )
        return candidates_df.filter(contains(self.column, substring))
