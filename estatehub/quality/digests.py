"""Find the ids whose records may differ between two sides, without shuffling the matching records.

Ids are hashed into a tree of ranges. A range's balance is the sum of one side's row digests minus
the sum of the other's, so it is zero where the sides match and can be aggregated without shuffling
rows. Only ranges with a nonzero balance are split further, and only the records in the resulting
leaves are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.operators.joins import bloom_filter_join, union_tagged
from estatehub.quality import compare
from estatehub.storage.folders import Folder

# Number of additional bits of the id hash used at each level of the tree.
BITS_PER_LEVEL = 10
HASH_BITS = 64


def _find_digest_mismatches(rows: DataFrame, scratch: Folder) -> DataFrame:
    """Return the hash (``place``) of each id whose ``signed`` digests do not sum to zero."""
    prefix_bits = BITS_PER_LEVEL
    while True:
        bucketed = rows.withColumn(
            "range", F.shiftright("place", HASH_BITS - prefix_bits)
        )
        balances = bucketed.groupBy("range").agg(
            F.sum("signed").alias("balance"), F.count("*")
        )
        mismatched = scratch.keep(
            balances.toDF("range", "balance", "size").filter("balance != 0")
        )
        if prefix_bits == HASH_BITS or not (
            max_range_size := mismatched.agg(F.max("size")).first()[0]
        ):
            return mismatched.selectExpr("range AS place")
        rows = bloom_filter_join(bucketed, mismatched.select("range"), "range")
        is_last_split = max_range_size <= 2**BITS_PER_LEVEL
        prefix_bits = (
            HASH_BITS if is_last_split else min(prefix_bits + BITS_PER_LEVEL, HASH_BITS)
        )


def paired(
    actual: DataFrame,
    expected: DataFrame,
    normalized_record: Column,
    scratch: Folder,
    expected_ids_repeat: bool = True,
) -> DataFrame:
    """Like `compare.pair_records`, but omit the records of ids whose `normalized_record` matches.

    Rows duplicated identically on both sides also cancel out, so the hashes of the expected ids are
    counted to detect them. Set `expected_ids_repeat` to False to skip this check when the expected
    ids are known to be unique.
    """
    digest = F.xxhash64(normalized_record, "dataset", "id").cast("decimal(20, 0)")
    tagged_df = scratch.keep(
        union_tagged("side", {"actual": actual, "expected": expected}).withColumns(
            {
                "place": F.xxhash64("dataset", "id"),
                "signed": digest * F.expr("IF(side = 'actual', 1, -1)"),
            }
        )
    )
    candidates = _find_digest_mismatches(tagged_df.select("place", "signed"), scratch)
    if expected_ids_repeat:
        duplicates = (
            tagged_df.filter("side = 'expected'")
            .groupBy("place")
            .count()
            .filter("count > 1")
        )
        candidates = scratch.keep(
            candidates.union(duplicates.select("place")).distinct()
        )
    matched = tagged_df.filter("side = 'actual'").join(candidates, "place", "left_anti")
    return scratch.keep(
        compare.pair_tagged_records(bloom_filter_join(tagged_df, candidates, "place"))
    ).unionByName(
        matched.selectExpr("id", "dataset", "1L AS actual_rows", "1L AS expected_rows"),
        allowMissingColumns=True,
    )
