"""Compare actual and expected data by row count, by key and by field.

Both sides are *records*: rows of ``dataset``, ``id`` and JSON ``record``. This lets any number of
datasets with different schemas share one shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from estatehub.functions import documents
from estatehub.functions.fields import parse_instant, instant, number, read
from estatehub.functions.keys import joined
from estatehub.functions.numbers import is_close
from estatehub.functions.text import composed
from estatehub.operators.joins import values_to_dataframe, union_tagged

SIDES = ("actual", "expected")
# Labels for the difference kinds when comparing the hub with the legacy hub.
HUB_DIFF_KINDS = {"actual_null": "hub_null", "expected_null": "legacy_null"}


def to_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert typed rows to ``id`` and JSON ``record``, joining composite key parts with ':'."""
    return df.select(
        joined(*key, separator=":").alias("id"),
        documents.build_message_body("*").alias("record"),
    )


def get_time_columns(df: DataFrame) -> list[str]:
    """Return the columns that `find_field_differences` should compare as timestamps."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, TimestampType | TimestampNTZType)
    ]


def count_rows(tables: Mapping[str, DataFrame], count_column: str) -> DataFrame:
    """Return one row per table, with its name in ``dataset`` and row count in `count_column`."""
    counts = {
        dataset: df.selectExpr(f"count(*) AS {count_column}")
        for dataset, df in tables.items()
    }
    return union_tagged("dataset", counts)


def pair_records(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per dataset and id, with each side's record and row count.

    Grouping instead of joining means that duplicate keys are counted and never fan out.
    """
    return pair_tagged_records(
        union_tagged("side", {"actual": actual, "expected": expected})
    )


def pair_tagged_records(tagged_df: DataFrame) -> DataFrame:
    """Like `pair_records`, for records already unioned and tagged with a ``side`` column."""
    agg_exprs = [
        expr
        for side in SIDES
        for expr in (
            f"count_if(side = '{side}') AS {side}_rows",
            f"min(record) FILTER (WHERE side = '{side}') AS {side}",
        )
    ]
    return tagged_df.groupBy("id", "dataset").agg(*map(F.expr, agg_exprs))


def find_unmatched_ids(pairs: DataFrame) -> DataFrame:
    """Return the ids found on only one ``side``: 'actual_only' or 'expected_only'."""
    return pairs.filter("actual_rows = 0 OR expected_rows = 0").selectExpr(
        "dataset", "id", "IF(actual_rows = 0, 'expected_only', 'actual_only') AS side"
    )


def repeated(pairs: DataFrame) -> DataFrame:
    """Return the ids duplicated on either side, which `find_field_differences` skips."""
    count_columns = ("actual_rows", "expected_rows")
    return pairs.filter(F.greatest(*count_columns) > 1).select(
        "dataset", "id", *count_columns
    )


def _is_equivalent(is_time: Column, exact_integers: bool) -> Column:
    """Compare the variants ``actual`` and ``expected``, whose text forms are in ``<side>_value``."""
    actual_text, expected_text = (F.col(f"{side}_value") for side in SIDES)
    timestamps = [F.date_trunc("second", read(side, instant())) for side in SIDES]
    numbers = [read(side, number()) for side in SIDES]
    integer_count, fractional_count = (
        sum(F.schema_of_variant(side).rlike(type_pattern).cast("int") for side in SIDES)
        for type_pattern in ("^BIGINT", "^(DECIMAL|DOUBLE)")
    )
    return (
        F.when(actual_text.eqNullSafe(expected_text), True)
        .when(actual_text.isNull() | expected_text.isNull(), False)
        .when(is_time, F.equal_null(*timestamps))
        .when((integer_count > 0) & (fractional_count == 0) & exact_integers, False)
        .when(integer_count + fractional_count > 0, is_close(*numbers))
        .otherwise(composed(actual_text) == composed(expected_text))
        .eqNullSafe(True)
    )


def _is_compared(field: Column, ignored_fields: Collection[str]) -> Column:
    return ~field.isin([name.lower() for name in ignored_fields]) & ~field.startswith(
        "_"
    )


def _is_time_field(
    field: Column, time_columns: Mapping[str, Collection[str]]
) -> Column:
    qualified_names = [
        f"{dataset}/{name.lower()}"
        for dataset in time_columns
        for name in time_columns[dataset]
    ]
    return F.concat_ws("/", "dataset", field).isin(qualified_names)


def normalize_record(
    ignored_fields: Collection[str], time_columns: Mapping[str, Collection[str]]
) -> Column:
    """Normalize ``record`` to sorted (name, text) entries, removing common formatting differences.

    If two records normalize to the same value, `find_field_differences` reports nothing for them.
    The converse does not hold: records that normalize differently may still be equivalent.
    """

    def normalize_value(field: Column, value: Column) -> Column:
        text = documents.as_text(value)
        is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        epoch_seconds = F.unix_seconds(parse_instant(text)).cast("string")
        return (
            F.when(
                _is_time_field(field, time_columns),
                F.coalesce(epoch_seconds, F.concat(F.lit("'"), text)),
            )
            .when(is_number, text.cast("double").cast("string"))
            .otherwise(F.concat(F.lit("'"), text))
        )

    fields = F.coalesce(documents.lowercase_members("record"), F.create_map())
    compared = F.map_filter(
        fields, lambda field, _: _is_compared(field, ignored_fields)
    )
    non_null = F.map_filter(
        F.transform_values(compared, normalize_value), lambda _, text: text.isNotNull()
    )
    return F.sort_array(F.map_entries(non_null))


def find_field_differences(
    pairs: DataFrame,
    ignored_fields: Collection[str],
    time_columns: Mapping[str, Collection[str]],
    exact_integers: bool = False,
) -> DataFrame:
    """Return one row per matched id and top-level field whose values differ beyond formatting.

    Field names are case-insensitive; those in `ignored_fields` or starting with '_' are skipped.
    A missing field is treated as null, and null equals only null. A dataset's `time_columns` are
    compared to the second, a number matches a number or numeric string within a tolerance, and
    everything else is compared as Unicode-normalized text. `exact_integers` disables the tolerance
    for integers, where it could let a wrong id pass.
    """
    field_maps = (
        F.coalesce(documents.lowercase_members(side), F.create_map()) for side in SIDES
    )
    zipped_fields = F.map_zip_with(
        *field_maps, lambda _, actual, expected: F.array(actual, expected)
    )
    field_values = (
        pairs.filter(
            "actual_rows = 1 AND expected_rows = 1 AND NOT actual <=> expected"
        )
        .select("dataset", "id", F.explode(zipped_fields).alias("field", "both"))
        .filter(_is_compared(F.col("field"), ignored_fields))
        .withColumns({side: F.col("both")[index] for index, side in enumerate(SIDES)})
        .withColumns({f"{side}_value": documents.as_text(side) for side in SIDES})
    )
    is_time = _is_time_field(F.col("field"), time_columns)
    return field_values.filter(~_is_equivalent(is_time, exact_integers)).selectExpr(
        "dataset",
        "id",
        "field",
        "CASE WHEN actual_value IS NULL THEN 'actual_null'"
        " WHEN expected_value IS NULL THEN 'expected_null' ELSE 'value' END AS kind",
        "actual_value",
        "expected_value",
    )


def summarize_comparison(
    pairs: DataFrame, differences: DataFrame, datasets: Sequence[str]
) -> DataFrame:
    """Count ids by side and differing fields and rows for each dataset, including empty ones."""
    diffs_per_id = differences.groupBy("dataset", "id").agg(
        F.count("*").alias("fields")
    )
    dataset_names = values_to_dataframe(pairs.sparkSession, "dataset", datasets)
    tagged_df = union_tagged(
        "fact", {"pair": pairs, "difference": diffs_per_id, "name": dataset_names}
    )
    agg_exprs = (
        "count_if(actual_rows > 0) AS actual_ids",
        "count_if(expected_rows > 0) AS expected_ids",
        "count_if(actual_rows > 0 AND expected_rows > 0) AS matched",
        "count_if(expected_rows = 0) AS actual_only",
        "count_if(actual_rows = 0) AS expected_only",
        "count_if(actual_rows > 1 OR expected_rows > 1) AS repeated_ids",
        "count(fields) AS rows_with_diffs",
        "coalesce(sum(fields), 0) AS field_diffs",
    )
    return tagged_df.groupBy("dataset").agg(*map(F.expr, agg_exprs))


def find_multiset_differences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare tables without a key, returning each row whose count differs, with both counts.

    Strings are Unicode-normalized first. Unlike a positional comparison of sorted rows, one extra
    row shows up as one difference.
    """
    normalized_columns = {
        name: composed(name) for name, dtype in actual.dtypes if dtype == "string"
    }
    tagged_df = union_tagged(
        "_side", {"actual": actual, "expected": expected}
    ).withColumns(normalized_columns)
    counts = (F.expr(f"count_if(_side = '{side}') AS {side}_count") for side in SIDES)
    return (
        tagged_df.groupBy(*actual.columns)
        .agg(*counts)
        .filter("actual_count != expected_count")
    )
