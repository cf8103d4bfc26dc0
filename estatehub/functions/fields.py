"""Extract typed columns from JSON with an unreliable schema.

A record schema is a mapping from column name to `Field`::

    shred(rows, "payload", {
        "name": text("name"),
        "orgnr": text("identifiers.number", "old.orgnr"),
        "interests": records("interests", name=text("name"), selected=flag("selected")),
    })

A field returns the first non-null value among its paths, or reads the current node if it has no
path. Keys are case-sensitive. Missing keys, JSON nulls, malformed JSON and failed casts all
produce null, so a bad record never fails a job.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from estatehub.functions import documents, nesting

# Integers that overflow BIGINT are parsed as decimals with scale 0.
_TEXT_TYPES_PATTERN = r"^(STRING|BIGINT|DECIMAL.(19|[23].),0)"
_NUMBER_PATTERN = r"^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *\z"
_ISO_TIME_PATTERN = (
    r"^(?:~t)?((?!000[01])\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)\z"
)
# Spark only parses a UTC offset that follows seconds, so missing seconds are inserted here.
_OFFSET_AFTER_MINUTES = r"(?<=^.{16})(?=[Z+-])"


class Node(NamedTuple):
    """A reference to a JSON value: a variant SQL expression and a path within that variant."""

    variant: str
    root: str = "$"

    def get(self, path: str, data_type: str = "string") -> str:
        """Return SQL that extracts the value at `path`, relative to this node."""
        suffix = path if path[:1] in ("", "[") else f".{path}"
        type_arg = "" if data_type == "variant" else f", '{data_type}'"
        return f"try_variant_get({self.variant}, '{self.root}{suffix}'{type_arg})"

    def below(self, path: str) -> Node:
        return Node(self.variant, f"{self.root}.{path}") if path else self

    def is_object(self) -> str:
        """Return a null-safe SQL predicate that checks whether the value is a JSON object."""
        return f"({self.get('', 'struct<>')} IS NOT NULL)"


# Fields return SQL rather than Columns because a schema has dozens of them, and every Column
# operation is a call into the JVM.
Field = Callable[[Node], str]


def _coalesce_paths(paths: Sequence[str], extract: Callable[[Node, str], str]) -> Field:
    def field(node: Node) -> str:
        exprs = [extract(node, path) for path in paths or [""]]
        return exprs[0] if len(exprs) == 1 else f"coalesce({', '.join(exprs)})"

    return field


def _converted_field(paths: Sequence[str], convert: Callable[[str], str]) -> Field:
    return _coalesce_paths(paths, lambda node, path: convert(node.get(path)))


def _column_exprs(node: Node, fields: Mapping[str, Field]) -> list[str]:
    return [f"{field(node)} AS `{name}`" for name, field in fields.items()]


def _struct_expr(node: Node, fields: Mapping[str, Field]) -> str:
    return f"struct({', '.join(_column_exprs(node, fields))})"


def text(*paths: str) -> Field:
    """Extract a string, or an integer cast to string."""
    return _coalesce_paths(
        paths,
        lambda node, path: (
            f"IF(schema_of_variant({node.get(path, 'variant')}) RLIKE '{_TEXT_TYPES_PATTERN}',"
            f" {node.get(path)}, NULL)"
        ),
    )


def anything(*paths: str) -> Field:
    """Extract any value as a string: strings are unquoted, other values are serialized as JSON."""
    return _converted_field(paths, nesting.unfolded)


def raw(path: str = "", data_type: str = "variant") -> Field:
    """Extract a value as a variant, or as a map or array of variants if it has that type."""
    return lambda node: node.get(path, data_type)


def json_text(*paths: str) -> Field:
    """Extract any value as a JSON string."""

    def serialize(node: Node, path: str) -> str:
        return nesting.unfolded(f"nullif(to_json({node.get(path, 'variant')}), 'null')")

    return _coalesce_paths(paths, serialize)


def integer(*paths: str) -> Field:
    """Extract a quoted or unquoted 64-bit integer. Fractional values become null."""
    return _converted_field(paths, lambda value: f"try_cast({value} AS BIGINT)")


def number(*paths: str, data_type: str = "double") -> Field:
    """Extract a quoted or unquoted number. A decimal `data_type` rounds half away from zero."""
    return _converted_field(
        paths,
        lambda value: f"try_cast(regexp_extract({value}, r'{_NUMBER_PATTERN}') AS {data_type})",
    )


def truncated(*paths: str) -> Field:
    """Extract a quoted or unquoted number, truncated toward zero to a 64-bit integer."""
    decimal_field = number(*paths, data_type="decimal(38,18)")
    return lambda node: f"try_cast({decimal_field(node)} AS BIGINT)"


def flag(*paths: str) -> Field:
    """Extract a boolean. Quoted values are case-insensitive."""
    return _converted_field(
        paths,
        lambda value: f"try_element_at(map('true', true, 'false', false), lower({value}))",
    )


def instant(*paths: str) -> Field:
    """Extract an ISO 8601 date or timestamp with an optional ``~t`` tag.

    Source systems use year 1 as a null sentinel, so it is read as null.
    """
    return _converted_field(
        paths,
        lambda value: (
            f"try_to_timestamp(regexp_replace(regexp_extract({value}, r'{_ISO_TIME_PATTERN}'),"
            f" r'{_OFFSET_AFTER_MINUTES}', ':00'))"
        ),
    )


def parse_instant(value: Column) -> Column:
    """Parse a string column to a timestamp using the same rules as `instant`."""
    iso_string = F.regexp_extract(value, _ISO_TIME_PATTERN, 1)
    return F.try_to_timestamp(
        F.regexp_replace(iso_string, _OFFSET_AFTER_MINUTES, ":00")
    )


def otherwise(field: Field, default_sql: str) -> Field:
    """Wrap `field` so that nulls are replaced with a default."""
    return lambda node: f"coalesce({field(node)}, {default_sql})"


def with_error_flag(field: Field) -> Field:
    """Wrap `field` in a struct of ``value`` and ``is_bad``, which flags failed conversions."""
    return lambda node: (
        f"struct({field(node)} AS value,"
        f" {node.get('')} IS NOT NULL AND {field(node)} IS NULL AS is_bad)"
    )


def record(path: str, **fields: Field) -> Field:
    """Extract a struct of `fields` that is null only if the value at `path` is missing or null."""
    return (
        lambda node: f"IF({node.get(path)} IS NULL, NULL, {_struct_expr(node.below(path), fields)})"
    )


def array(*paths: str) -> Field:
    """Extract an array of variants for `unnest`: null if missing, empty if not an array."""
    return _coalesce_paths(
        paths,
        lambda node, path: (
            f"coalesce({node.get(path, 'array<variant>')},"
            f" IF({node.get(path)} IS NULL, NULL, array()))"
        ),
    )


def elements(*paths: str, each: Field) -> Field:
    """Extract an `array` and apply the field `each` to every element."""
    return (
        lambda node: f"transform({array(*paths)(node)}, element -> {each(Node('element'))})"
    )


def records(*paths: str, **fields: Field) -> Field:
    """Extract an array of structs. Non-object elements become null and keep their position."""
    return elements(*paths, each=optional_struct("", **fields))


def optional_struct(path: str, **fields: Field) -> Field:
    """Extract a struct of `fields` if the value at `path` is an object, otherwise null."""
    return lambda node: (
        f"IF({node.below(path).is_object()}, {_struct_expr(node.below(path), fields)}, NULL)"
    )


def fields_from_ddl(columns: str, named: bool = True) -> dict[str, Field]:
    """Build a field mapping from a DDL schema for `shred`, or for `conform` if `named` is false."""

    def to_field(column: StructField) -> Field:
        path = column.name if named else ""
        data_type = column.dataType.simpleString()
        if isinstance(column.dataType, IntegralType):
            return lambda node: f"try_cast({integer(path)(node)} AS {data_type})"
        if isinstance(column.dataType, NumericType):
            return number(path, data_type=data_type)
        return {"string": text, "boolean": flag, "timestamp": instant}[data_type](path)

    return {column.name: to_field(column) for column in StructType.fromDDL(columns)}


def path_case_variants(path: str) -> list[str]:
    """Return all variants of a path with each segment as given or with a lowercase first letter."""
    segment_variants = [
        dict.fromkeys([name, name[0].lower() + name[1:]]) for name in path.split(".")
    ]
    return [".".join(segments) for segments in itertools.product(*segment_variants)]


def read(variant_sql: str, field: Field) -> Column:
    """Extract a single field from an already parsed variant."""
    return F.expr(field(Node(variant_sql)))


def with_column_no_inline(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing the optimizer from inlining its expression.

    Catalyst pushes filters below a projection by inlining the projected expressions, so every
    predicate on a parsed field would reparse the document. An outer generator blocks that.
    The value must still be computed in a projection, because only there does the size estimate
    grow with the row width. If the estimate later shrinks without having grown, large tables
    look small enough to broadcast.
    """
    return rows.withColumn(name, F.array(value)).withColumn(
        name, F.expr(f"explode_outer({name})")
    )


def with_parsed_json(
    rows: DataFrame, text_sql: str, name: str, any_depth: bool = False
) -> DataFrame:
    """Parse JSON once into a variant column that `shred` accepts. Malformed JSON becomes null.

    JSON nested 1,000 levels or deeper also becomes null unless `any_depth` is set, which
    produces a larger query plan.
    """
    build_parse_sql = nesting.framed_at_any_depth if any_depth else documents.framed
    parsed_df = with_column_no_inline(rows, name, F.expr(build_parse_sql(text_sql)))
    return parsed_df.withColumn(
        name, F.expr(f"IF({documents.is_whole(name)}, {name}, NULL)")
    )


def shred(rows: DataFrame, column: str, fields: Mapping[str, Field]) -> DataFrame:
    """Replace `column`, a JSON string or the output of `with_parsed_json`, with typed columns."""
    if not isinstance(rows.schema[column].dataType, VariantType):
        rows = with_parsed_json(rows, column, column)
    typed_exprs = _column_exprs(Node(column, documents.WRAPPED_ROOT_PATH), fields)
    return rows.selectExpr(f"* EXCEPT ({column})", *typed_exprs)


def unnest(rows: DataFrame, column: str, fields: Mapping[str, Field]) -> DataFrame:
    """Explode an `array` column into rows with a zero-based ``position`` and typed columns."""
    exploded_df = rows.selectExpr(
        f"* EXCEPT ({column})", f"posexplode({column}) AS (position, _item)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (_item)", *_column_exprs(Node("_item"), fields)
    )


def conform(rows: DataFrame, column: str, fields: Mapping[str, Field]) -> DataFrame:
    """Add one typed column per field from the JSON object in `column`, ignoring key case.

    If keys differ only in case, the first is used. Extra keys are dropped and missing keys are null.
    """
    members_df = with_column_no_inline(
        rows, "_members", documents.lowercase_members(column)
    )
    typed_exprs = (
        f"{f(Node(f'_members[{name.lower()!r}]'))} AS `{name}`"
        for name, f in fields.items()
    )
    return members_df.selectExpr("* EXCEPT (_members)", *typed_exprs)
