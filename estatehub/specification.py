"""Reference implementations of each job's output in plain DuckDB SQL.

The queries live in the ``sql`` folder next to their job's code, and the tests compare the two
results. A query runs in a UTC session and references input tables and other queries by name.
The queries are written for clarity, not for scale.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_JSON_VALUE_SQL = "json_extract_string({0}, {1})"
_JSON_TYPE_SQL = "json_type({0}, {1})"
_ISO_TIMESTAMP_PATTERN = (
    r"(~t)?\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

# Macros for the shared value-parsing rules. Their arguments must be identifiers or literals.
SQL_MACROS = {
    "as_text": f"IF({_JSON_TYPE_SQL} IN ('VARCHAR', 'BIGINT', 'UBIGINT'), {_JSON_VALUE_SQL}, NULL)",
    "as_integer": rf"IF(regexp_full_match({_JSON_VALUE_SQL}, ' *[+-]?\d+ *')"
    rf" OR {_JSON_TYPE_SQL} = 'DOUBLE' AND {_JSON_VALUE_SQL} LIKE '%.0', TRY_CAST({_JSON_VALUE_SQL} AS BIGINT), NULL)",
    "as_number": f"IF(regexp_full_match({_JSON_VALUE_SQL}, '{_NUMBER_PATTERN}'),"
    f" TRY_CAST({_JSON_VALUE_SQL} AS DOUBLE), NULL)",
    "as_flag": f"CASE lower({_JSON_VALUE_SQL}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "as_time": f"IF(regexp_full_match({_JSON_VALUE_SQL}, '{_ISO_TIMESTAMP_PATTERN}') AND ltrim({_JSON_VALUE_SQL}, '~t') >= '0002',"
    f" TRY_CAST(ltrim({_JSON_VALUE_SQL}, '~t') AS TIMESTAMPTZ), NULL)",
    "as_json": f"IF({_JSON_TYPE_SQL} != 'NULL', json_extract({{0}}, {{1}}), NULL)",
    "as_list": f"IF({_JSON_TYPE_SQL} = 'ARRAY', json_extract(json_extract({{0}}, {{1}}), '$[*]'), [])",
    "as_id": "IF(regexp_full_match({0}, '0|[1-9][0-9]{{0,17}}'), TRY_CAST({0} AS BIGINT), NULL)",
    "bare_org_number": "nullif(regexp_replace({0}, ' |-|MVA', '', 'g'), '')",
    "basic_plane": r"regexp_replace({0}, '[\x{{10000}}-\x{{10FFFF}}]', '', 'g')",
    "digits_of": "nullif(regexp_replace({0}, '[^0-9]', '', 'g'), '')",
    "is_email": "({0} LIKE '%@%.%' AND {0} NOT LIKE '%/%')",
    "exact_sum": "sum({0}::VARCHAR::DECIMAL(28, 14))::VARCHAR::DOUBLE",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)")
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@functools.cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _files()


def build_query(name: str) -> str:
    """Build a self-contained version of the named query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for source in _SOURCE_TABLE_PATTERN.findall(sql):
            if has(source) and source not in ctes:
                add_cte(source)
        ctes[cte_name] = _MACRO_CALL_PATTERN.sub(
            lambda match: SQL_MACROS[match[1]].format(*match[2].split(", ")), sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
