"""Edge case tests for column expressions."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatehub.functions import documents, keys, numbers, text, times, trees
from tests import brute_force
from tests.support import collect_dicts, evaluate_expression, frame, utc, values

TEXT_FUNCTION_CASES = [
    (text.trimmed, {" a ": "a", "\ta": "\ta", "  ": None, None: None}),
    (text.digits, {"[I:0042]": "0042", "[I:]": None, "٣": None}),
    (
        text.bare_org_number,
        {"NO 111-222 333MVA": "NO111222333", "M VA": "MVA", " - ": None},
    ),
    (text.basic_plane, {"Hus\U0001f3e0 på": "Hus på"}),
    (text.is_email, {"a@b.no": True, "a@b.": True, "a.b@c": False, "a/b@c.no": False}),
    (
        text.is_email,
        {"@" * 100_000: False, "a@b@c.no": True, "a@b.no/c": False, None: None},
    ),
    (
        text.first_quoted,
        {'NO:"Åpen";US:"Open";': "Åpen", 'NO:"";': 'NO:"";', "Åpen": "Åpen"},
    ),
    (text.without_language_frame, {'NO:"A";US:"B";': 'A";US:"B', 'A";\n': 'A";\n'}),
    (text.percent_escaped, {"a b/ø+*~-._": "a%20b%2F%C3%B8%2B%2A~-._", "%7E": "%257E"}),
    (text.composed, {"a\u030a": "å", "ﬁ": "ﬁ", "": "", None: None}),
    (
        keys.integer_key,
        {"0": 0, "12": 12, "012": None, "12\n": None, "1" * 19: None, "-1": None},
    ),
    (keys.day, {"2025-01-01T00:30:00+01:00": "2024-12-31", "soon": "soon", None: None}),
    (
        documents.is_object,
        {" {}": True, "[]": False, "{": False, "{}]": False, None: False},
    ),
    (
        times.crm_time,
        {
            "[D:01/26/2022 00:01:00.5000000]": utc("2022-01-26T00:01:00.5"),
            "[D:01/01/0001 00:00:00.0000000]": None,
            "[D:13/01/2022 00:00:00.0000000]": None,
            "2022-01-26": None,
        },
    ),
]


@pytest.mark.parametrize(("function", "cases"), TEXT_FUNCTION_CASES)
def test_unary_string_functions(spark, function, cases):
    assert evaluate_expression(spark, function("x"), cases) == cases


def test_format_plain_decimal_omits_exponent_and_trailing_zeros(spark):
    cases = {
        45.2: "45.2",
        40.0: "40",
        12345678.0: "12345678",
        1e-7: "0.0000001",
        -0.0: "0",
    }
    assert (
        evaluate_expression(
            spark, numbers.format_plain_decimal(F.col("x")), cases, "double"
        )
        == cases
    )


def test_band_upper_bound_is_inclusive(spark):
    cases = {30.0: 1, 30.1: 2, 47.5: 2, 99.0: 3, None: None}
    assert (
        evaluate_expression(
            spark, numbers.band(F.col("x"), [30, 47.5]), cases, "double"
        )
        == cases
    )


def test_deterministic_sum_is_exact_and_handles_large_values(spark):
    amounts = [
        ("a", 0.1),
        ("a", 0.2),
        ("a", None),
        ("b", None),
        ("c", 1e300),
        ("c", 1.0),
    ]
    sums_df = (
        frame(spark, "k string, x double", *amounts)
        .groupBy("k")
        .agg(numbers.deterministic_sum("x"))
    )
    assert values(sums_df) == [("a", 0.3), ("b", None), ("c", 1e300)]


def test_keys_keep_separators_and_skip_empty_fallbacks(spark):
    df = frame(spark, "a string, b int", ("x", None), ("", 7), (None, None))
    key_exprs = keys.joined("a", "b", separator="-"), keys.first_non_empty("a", "b")
    assert values(df.select(*key_exprs)) == [("-", None), ("-7", "7"), ("x-", "x")]


def test_subtract_months_clamps_to_month_end(spark):
    cases = {utc("2025-08-31T23:59:59"): utc("2025-02-28T23:59:59")}
    assert (
        evaluate_expression(
            spark, times.subtract_months(F.col("x"), F.lit(6)), cases, "timestamp"
        )
        == cases
    )


def test_date_from_parts_handles_missing_and_invalid_parts(spark):
    parts = [(2020, None, None), (2021, 2, 30), (None, 1, 1), (10**12, 1, 1)]
    df = frame(spark, "y bigint, m bigint, d bigint", *parts)
    dates_df = df.select(times.date_from_parts("y", "m", "d"))
    assert values(dates_df) == [None, None, None, date(2020, 1, 1)]


EDGE_CASE_FRAGMENTS = st.sampled_from(['"', "\\", ":null", ",", "{", "a", "\n"])
EDGE_CASE_TEXT = st.lists(EDGE_CASE_FRAGMENTS, max_size=4).map("".join)
JSON_VALUES = st.recursive(
    st.none() | st.integers(0, 9) | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=4),
    max_leaves=10,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(JSON_VALUES, min_size=15, max_size=15))
def test_drop_null_properties_preserves_null_like_strings(spark, samples):
    json_strings = [json.dumps(sample, separators=(",", ":")) for sample in samples]
    stripped = evaluate_expression(
        spark, documents.drop_null_properties("x"), json_strings
    )
    assert [json.loads(stripped[s]) for s in json_strings] == brute_force.drop_nulls(
        samples
    )


def test_drop_null_properties_handles_very_long_strings(spark):
    expected = {"text": 'a"\\' * 100_000}
    document = json.dumps(expected | {"gone": None}, separators=(",", ":"))
    [stripped] = evaluate_expression(
        spark, documents.drop_null_properties("x"), [document]
    ).values()
    assert json.loads(stripped) == expected


def test_clean_legacy_json_normalizes_recursively(spark):
    cases = {
        '{"a:n": 1, "b:n": 2, "_x:y": 3, "rdf:type": "~:t", "a:b:c": 4}': (
            '{"n":1,"_x:y":3,"rdf:type":"t","b:c":4}'
        ),
        '[{"s:v": ["~f007.50", "~fx", "~t~t1", "~", true, null]}]': (
            '[{"v":[7.50,"~fx","~t1","~",true,null]}]'
        ),
        '{"n": "~f1234567890123456.78"}': '{"n":1234567890123456.78}',
        '{"n": NaN}': None,
        "[" * 100_000: None,
        None: None,
    }
    assert evaluate_expression(spark, trees.clean_legacy_json("x"), cases) == cases


def test_flatten_json_returns_leaves_with_escaped_json_pointers(spark):
    document = r'{"a/b": [1, {"~": null}], "empty": {}, "s": "\ud800", "t": true}'
    leaves_df = frame(spark, "x string", document, "[1]").select(
        F.inline(trees.flatten_json("x"))
    )
    assert values(leaves_df) == [
        ("/a~1b/0", "number", None, 1.0),
        ("/a~1b/1/~0", "null", None, None),
        ("/s", "string", "?", None),
        ("/t", "boolean", "true", None),
    ]


def test_diff_json_paths_reports_only_semantic_differences(spark):
    cases = [
        ('{"a": 1, "b": "å", "_n": 1}', '{"b": "a\u030a", "a": 1.0000001}', []),
        ('{"a": {"_n": 1}}', '{"a": {}}', ["/a/_n"]),
        ('{"a": null}', "{}", ["/a"]),
        ('{"a": [1, 2], "b": [1]}', '{"a": [2, 2], "b": []}', ["/a/0", "/b"]),
        ('{"a": 1, "b": 1}', '{"a": true, "b": "1"}', ["/a", "/b"]),
        ("{}", "{", None),
    ]
    df = frame(spark, "a string, b string, expected array<string>", *cases)
    for row in collect_dicts(df.withColumn("found", trees.diff_json_paths("a", "b"))):
        assert row["found"] == row["expected"]
