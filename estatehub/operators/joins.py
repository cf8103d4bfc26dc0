"""Join helpers that tolerate heavily skewed keys.

None of these force an input table to be broadcast. Spark broadcasts a side that is small enough,
and otherwise shuffles both sides and splits any skewed partitions.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size, in 64-bit words, of the Bloom filter that `bloom_filter_join` broadcasts.
BLOOM_FILTER_WORDS = 2**17
# Keys per Bloom filter word in `push_down_key_filter`, for a false positive rate of about 1%.
KEYS_PER_WORD = 4
# Size cap for that filter: 8 MB, for a false positive rate of about 5% at ten million keys.
MAX_FILTER_WORDS = 2**20


def _normalize_key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _enable_skew_split(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hide any existing partitioning by `key` from the planner, so that AQE can split skew.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly
    from a shuffle. A side that was just grouped by the join key would skip that shuffle, forcing
    all of the other side's rows for a hot key into one task.
    """
    return rows.withColumns({name: F.expr(f"greatest(`{name}`, NULL)") for name in key})


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key. The key may be skewed in `rows`."""
    return rows.join(
        _enable_skew_split(table, _normalize_key_columns(on)),
        _normalize_key_columns(on),
        how,
    )


def bloom_filter_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Inner join a large `rows` DataFrame with a small, already materialized `keys_df`.

    A fixed-size Bloom filter drops most non-matching rows before the shuffle. It has no false
    negatives: a very large key set only lets more rows through to the join.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), BLOOM_FILTER_WORDS).alias(
        "_word"
    )
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    candidates_df = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word"
    )
    candidates_df = candidates_df.filter(
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    ).select(*rows.columns)
    return candidates_df.join(keys_df, key)


def skew_safe_left_join(
    rows: DataFrame, right_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Left join on a key that may be skewed on either side.

    Spark never splits the nullable side of an outer join, but it can split either side of an inner
    join. The result is therefore built as the union of an inner join and an anti join.
    """
    join_keys = _normalize_key_columns(on)
    matched_df = lookup(
        _enable_skew_split(rows, join_keys), right_df, join_keys, "inner"
    )
    unmatched_df = lookup(
        rows, right_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def flag_duplicate_keys(
    rows: DataFrame, key: Sequence[str], name: str, among: DataFrame
) -> DataFrame:
    """Flag rows whose key is duplicated in `among`. Keys containing a null are never flagged."""
    duplicate_keys = (
        among.groupBy(*key).agg((F.count("*") > 1).alias(name)).filter(name)
    )
    return lookup(rows, duplicate_keys, key).withColumn(name, F.col(name).isNotNull())


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(
        f"_rows.`{name}` <=> _keys.`{name}`" for name in keys.columns
    )
    return rows.alias("_rows").join(keys.alias("_keys"), F.expr(join_condition), how)


def with_key_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns, using a null-safe semi join."""
    return _filter_by_keys(rows, keys, "left_semi")


def push_down_key_filter(query: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `with_key_in` for materialized `keys`, pruning most other rows at the scan.

    Spark does not push a semi join below a projection with computed columns, but it does push a
    filter through projections, lookups and rankings. The keys are therefore also applied as a
    Bloom filter of bounded size. A larger key set only lets more rows through to the exact join.

    Each key sets three bits of one word. The driver collects only the aggregated words, never a
    row per key.
    """
    cast_exprs = (
        f"CAST(`{n}` AS {query.schema[n].dataType.simpleString()})"
        for n in keys.columns
    )
    hash_sql = f"xxhash64({', '.join(cast_exprs)})"
    words = np.zeros(min(keys.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS), np.int64)
    word_index = F.expr(f"int(pmod(shiftright({hash_sql}, 18), {len(words)}))")
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, int(({hash_sql} >> {n}) & 63))" for n in (0, 6, 12))
    )
    nonzero_words = keys.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow()
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    # Use a scalar subquery because a literal would be inlined in every copy of the plan.
    bloom_filter = query.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    may_match = F.bitwise_not(F.get(bloom_filter, word_index)).bitwiseAND(bit_mask) == 0
    return with_key_in(query.filter(may_match), keys)


def without_key_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, using a null-safe anti join."""
    return _filter_by_keys(rows, keys, "left_anti")


def merge_sources(key: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join an entity's sources, given in descending priority, into one row per key.

    Columns shared by several sources are coalesced in priority order. ``source`` holds the name of
    the first source that contains the key.
    """
    column_refs: dict[str, list[str]] = {"source": []}
    aliased_dfs = []
    for source_name, df in sources.items():
        column_refs["source"].append(f"{source_name}._source")
        for name in df.columns:
            if name != key:
                column_refs.setdefault(name, []).append(f"{source_name}.`{name}`")
        aliased_dfs.append(
            df.withColumn("_source", F.lit(source_name)).alias(source_name)
        )
    joined_df = functools.reduce(
        lambda left, right: left.join(right, key, "full"), aliased_dfs
    )
    coalesce_exprs = (
        f"coalesce({', '.join(refs)}) AS `{name}`" for name, refs in column_refs.items()
    )
    return joined_df.selectExpr(key, *coalesce_exprs)


def values_to_dataframe(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    """Build a one-column DataFrame from `values`, so that reports can include empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def union_tagged(tag_column: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, with each one's name in `tag_column` and nulls for missing columns."""
    tagged_dfs = (
        df.select(F.lit(name).alias(tag_column), "*")
        for name, df in dfs_by_name.items()
    )
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
