"""Tests for extracting typed values from JSON. The malformed documents are synthetic."""

from decimal import Decimal

import pytest

from estatehub.functions import fields
from tests.support import collect_dicts, frame, utc, values


def read(spark, field, cases) -> dict:
    """Map each JSON value to the result of extracting it with a field at path ``v``."""
    df = frame(spark, "x string, doc string", *((x, f'{{"v": {x}}}') for x in cases))
    return {
        row["x"]: row["y"]
        for row in collect_dicts(fields.shred(df, "doc", {"y": field}))
    }


CONVERSIONS = {
    "text": {
        '" a "': " a ",
        '""': "",
        '"true"': "true",
        "42": "42",
        "123456789012345678901": "123456789012345678901",
        "1.0": None,
        "true": None,
        '{"a": 1}': None,
        "[]": None,
        "null": None,
    },
    "integer": {
        "7": 7,
        '"-7"': -7,
        "1.7": None,
        '""': None,
        "true": None,
        "1" * 20: None,
    },
    "number": {
        "1.5": 1.5,
        '"1e3"': 1000,
        '"1,5"': None,
        '"NaN"': None,
        '"1d"': None,
        "true": None,
    },
    "truncated": {
        "3.9": 3,
        '"-3.9"': -3,
        "9007199254740993": 9007199254740993,
        '"x"': None,
    },
    "flag": {"true": True, '"FALSE"': False, '"yes"': None, "1": None, '""': None},
    "instant": {
        '"2025-03-01"': utc("2025-03-01"),
        '"~t2025-03-01T10:00:00.25"': utc("2025-03-01T10:00:00.25"),
        '"2025-03-01T01:00:00+02:00"': utc("2025-02-28T23:00"),
        '"2025-03-01T10:30Z"': utc("2025-03-01T10:30"),
        '"1500-01-01T00:00:00"': utc("1500-01-01"),
        '"0001-01-01T00:00:00Z"': None,
        '"2025-02-30"': None,
        '"2025-03-01\\n"': None,
        '"now"': None,
        "2025": None,
    },
    "anything": {'"a"': "a", "false": "false", "[1]": "[1]", "null": None},
    "json_text": {
        '"a"': '"a"',
        '{"b": null, "a": 1}': '{"a":1,"b":null}',
        "null": None,
    },
}


@pytest.mark.parametrize("kind", CONVERSIONS)
def test_casts_valid_values_and_returns_null_otherwise(spark, kind):
    assert (
        read(spark, getattr(fields, kind)("v"), CONVERSIONS[kind]) == CONVERSIONS[kind]
    )


def test_decimals_round_half_away_from_zero(spark):
    cases = {"2.675": Decimal("2.68"), '"-0.005"': Decimal("-0.01"), "1e30": None}
    assert read(spark, fields.number("v", data_type="decimal(18,2)"), cases) == cases


def test_records_preserves_positions_and_treats_non_arrays_as_empty(spark):
    cases = {
        '[{"n": 1}, 5, {}]': [{"n": 1}, None, {"n": None}],
        "{}": [],
        '""': [],
        "null": None,
    }
    assert read(spark, fields.records("v", n=fields.integer("n")), cases) == cases


def test_shred_handles_duplicate_keys_fallback_paths_and_malformed_json(spark):
    cases = {
        '{"a": "first", "a": "last"}': "last",
        '{"A": "other case"}': None,
        '{"a": null, "old": {"a": "fallback"}}': "fallback",
        '{"a": "cut"': None,
        '{"a": "x"} and more': None,
        '{"a": "x"}, {"a": "y"}': None,
        "{'a': 'x'}": None,
        "": None,
        None: None,
    }
    df = frame(spark, "x string, doc string", *((text, text) for text in cases))
    assert (
        dict(values(fields.shred(df, "doc", {"a": fields.text("a", "old.a")}))) == cases
    )


def test_unnest_adds_element_positions(spark):
    documents = {1: '{"v": [{"n": 1}, 0, {"n": 3}]}', 2: '{"v": 1}'}
    df = frame(spark, "id int, doc string", *documents.items())
    array_df = fields.shred(df, "doc", {"v": fields.array("v")})
    exploded_df = fields.unnest(array_df, "v", {"n": fields.integer("n")})
    assert values(exploded_df) == [(1, 0, 1), (1, 1, None), (1, 2, 3)]


def test_conform_uses_first_case_variant_of_field_name(spark):
    cases = {
        '{"NAME": "a", "name": "b"}': "a",
        '{"name": "b", "NAME": "a"}': "b",
        '{"NAME": null, "name": "b"}': None,
        '{"NAME": "a", "name": "b", "NAME": "c"}': "c",
        '{"extra": 1}': None,
    }
    typed_df = fields.conform(
        frame(spark, "doc string", *cases), "doc", {"Name": fields.text()}
    )
    assert dict(values(typed_df)) == cases


def test_path_case_variants_returns_all_combinations():
    assert fields.path_case_variants("A.Bc.d") == [
        "A.Bc.d",
        "A.bc.d",
        "a.Bc.d",
        "a.bc.d",
    ]


def test_shred_returns_null_beyond_999_nesting_levels(spark):
    def nested_json(depth: int) -> str:
        return f'{{"deep": {"[" * (depth - 1)}{"]" * (depth - 1)}, "name": "top"}}'

    df = frame(
        spark,
        "levels int, x string",
        *((n, nested_json(n)) for n in (999, 1000, 50_000)),
    )
    parsed_df = fields.shred(df, "x", {"name": fields.text("name")})
    assert values(parsed_df) == [(999, "top"), (1000, None), (50_000, None)]
