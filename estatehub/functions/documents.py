"""Native Spark expressions for JSON documents stored as strings."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WRAPPED_ROOT_PATH = "$[0]"
# Randomized per process so that input cannot be crafted to contain it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def framed(text_sql: str) -> str:
    """Return SQL that parses JSON into a variant with the document at `WRAPPED_ROOT_PATH`.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the input
    in an array that ends with a sentinel lets us check that the entire string was valid JSON.
    """
    return f"""try_parse_json(concat('[', {text_sql}, ',{{"{_END_SENTINEL}":0}}]'))"""


def is_whole(wrapped_sql: str) -> str:
    """Return a SQL predicate that checks whether the input to `framed` was one JSON value."""
    return f"try_variant_get({wrapped_sql}, '$[1].{_END_SENTINEL}') IS NOT NULL"


def _is_json_starting_with(column: str, first_char: str) -> str:
    return (
        rf"`{column}` RLIKE r'^\s*\{first_char}' AND {is_whole(framed(f'`{column}`'))}"
    )


def is_object(column: str) -> Column:
    """Check whether the column holds exactly one valid JSON object. Never returns null."""
    return F.expr(_is_json_starting_with(column, "{"))


def is_array(column: str) -> Column:
    """Check whether the column holds exactly one valid JSON array. Never returns null."""
    return F.expr(_is_json_starting_with(column, "["))


def unwrap_double_encoded(column: str) -> str:
    """Return SQL that decodes a double-encoded payload, i.e. a single JSON string literal.

    Any other value is returned unchanged.
    """
    decoded = f"string(try_parse_json(`{column}`))"
    is_string = _is_json_starting_with(column, '"')
    return f"IF({is_string}, {decoded}, `{column}`)"


def members(document: Column | str) -> Column:
    """Parse a JSON object into a ``map<string, variant>``, preserving key order."""
    # Rebuilding the map deduplicates keys, keeping the last value.
    return F.map_concat(
        F.from_json(document, "map<string, variant>", _STRICT_JSON_OPTIONS)
    )


def lowercase_members(document: Column | str) -> Column:
    """Return `members` with lowercased keys, keeping the first of keys that differ only in case."""
    entries = F.transform(
        F.map_entries(members(document)),
        lambda entry: F.struct(F.lower(entry.key), entry.value),
    )
    return F.map_from_entries(F.reverse(entries))


def resolve_field_name(field_map: Column, name: Column) -> Column:
    """Return the key that matches `name` exactly, else the first match ignoring case, else null."""
    matching_keys = F.filter(
        F.map_keys(field_map), lambda key: F.lower(key) == F.lower(name)
    )
    return F.coalesce(
        F.when(F.map_contains_key(field_map, name), name), F.get(matching_keys, 0)
    )


def normalize_key_case(field_map: Column, names: Iterable[str]) -> Column:
    """Rename the key that `resolve_field_name` finds for each of `names` to that name."""
    canonical_names = F.create_map(
        *(F.lit(item) for name in names for item in (name.lower(), name))
    )

    def normalize_key(key: Column, _value: Column) -> Column:
        name = canonical_names.cast("map<string, string>")[F.lower(key)]
        return F.when(
            name.isNotNull() & (key == resolve_field_name(field_map, name)), name
        ).otherwise(key)

    return F.transform_keys(field_map, normalize_key)


def as_text(variant: Column | str) -> Column:
    """Cast a variant to string: strings are unquoted, JSON null is null, the rest is JSON."""
    return F.try_variant_get(variant, "$", "string")


def as_map(variant: Column | str) -> Column:
    """Cast a variant object to ``map<string, variant>``, or return null for non-objects."""
    return F.try_variant_get(variant, "$", "map<string, variant>")


def drop_null_properties(compact_json: Column | str) -> Column:
    """Remove null properties at any depth from `to_json` output, keeping null array elements.

    The last regex alternative consumes whole string literals, so string content that looks like
    a null property is not modified.
    """
    null_property = f"{_JSON_STRING_PATTERN}:null"
    pattern = (
        rf"(?<=\{{)(?:{null_property},?)++|,{null_property}|({_JSON_STRING_PATTERN})"
    )
    return F.regexp_replace(compact_json, pattern, "$1")


def build_message_body(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object with explicit nulls, so consumers can clear a value."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
