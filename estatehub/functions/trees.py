"""Arrow UDFs for arbitrary-depth JSON traversals that Spark's built-in functions cannot express.

They run on Arrow batches, after Spark has filtered, deduplicated and joined the documents.
"""

from __future__ import annotations

import json
import math
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from json.encoder import encode_basestring_ascii as _quote
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from estatehub.functions.numbers import RELATIVE_TOLERANCE

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAGGED_NUMBER = re.compile(
    r"~f([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,9})?)", re.ASCII
)
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)
_SEPARATORS = re.compile(r"[\s,:]*")
_RESERVED_PREFIXES = ("_", "rdf:")
_LEAF_TYPE = pa.struct(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "text_value": pa.string(),
        "number_value": "float64",
    }
)


def clean_legacy_json(document: Column | str) -> Column:
    """Convert a legacy entity to a plain JSON string, or null if it is malformed.

    Namespaces are stripped from keys at every depth, except for keys starting with ``_`` or
    ``rdf:``. If keys collide, the first is kept. ``~f1.5`` is converted to a number, and other
    type tags such as ``~t`` are stripped from the start of strings.
    """
    return _apply_json_udf(
        lambda text: _serialize_cleaned(_parse(text, Decimal)), pa.string(), document
    )


def flatten_json(document: Column | str) -> Column:
    """Flatten a JSON object into one struct per scalar: JSON Pointer, kind, text and number."""

    def flatten(text: str) -> list[tuple]:
        root = _parse(text)
        return list(_iter_leaves(root)) if isinstance(root, dict) else []

    return _apply_json_udf(flatten, pa.list_(_LEAF_TYPE), document)


def diff_json_paths(left: Column | str, right: Column | str) -> Column:
    """Return the JSON Pointers where two documents differ, or null if either is malformed.

    Ignores key order, Unicode normalization form, numeric differences within tolerance, and
    top-level metadata keys starting with ``_`` or ``rdf:``.
    """

    def parse_without_metadata(text: str) -> Any:
        root = _parse(text)
        if not isinstance(root, dict):
            return root
        return {
            key: root[key] for key in root if not key.startswith(_RESERVED_PREFIXES)
        }

    def diff(left_json: str, right_json: str) -> list[str]:
        return list(
            _iter_diff_paths(
                parse_without_metadata(left_json), parse_without_metadata(right_json)
            )
        )

    return _apply_json_udf(diff, pa.list_(pa.string()), left, right)


def extract_raw_json(document: Column | str, path: Column | str) -> Column:
    """Return the raw JSON text at a path of keys, since reserializing would reformat numbers."""

    def extract(text: str, keys: list[str]) -> str | None:
        for key in keys:
            text = text and dict(_iter_raw_members(text)).get(key)
        return text

    return _apply_json_udf(extract, pa.string(), document, path)


def _iter_raw_members(text: str) -> Iterator[tuple[str, str]]:
    decoder = json.JSONDecoder()
    pos = text.index("{") + 1
    while text[(pos := _SEPARATORS.match(text, pos).end())] == '"':
        key, pos = decoder.raw_decode(text, pos)
        start = _SEPARATORS.match(text, pos).end()
        _, pos = decoder.raw_decode(text, start)
        yield key, text[start:pos]


def _apply_json_udf(
    func: Callable[..., Any], return_type: pa.DataType, *documents: Column | str
) -> Column:
    def try_apply(*args: Any) -> Any:
        try:
            return None if None in args else func(*args)
        except (ValueError, ArithmeticError):
            return None

    def walk_json(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(try_apply, *(column.to_pylist() for column in columns))),
            return_type,
        )

    return F.arrow_udf(walk_json, from_arrow_type(return_type))(*documents)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse(text: str, number_type: type = float) -> Any:
    number_parsers = {"parse_float": number_type, "parse_int": number_type}
    try:
        return json.loads(text, parse_constant=_reject_constant, **number_parsers)
    except RecursionError:
        return _parse_iteratively(text, number_parsers)


def _parse_iteratively(text: str, number_parsers: dict[str, type]) -> Any:
    """Parse each container as it closes, using NaN as a placeholder for nested containers."""
    stack: list[tuple[list[str], list[Any]]] = [([], [])]

    def pop_container() -> Any:
        tokens, children = stack.pop()
        child_iter = iter(children)
        return json.loads(
            "".join(tokens), parse_constant=lambda _: next(child_iter), **number_parsers
        )

    for token in _STRING_OR_BRACKET.split(text):
        if not token.startswith('"') and ("NaN" in token or "Infinity" in token):
            _reject_constant(token)
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = pop_container()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(value)
    return pop_container()


def _serialize_cleaned(root: Any) -> str:
    # Tuples on the stack hold serialized output; all other items still need to be cleaned.
    chunks, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, dict | list):
            is_object = isinstance(node, dict)
            members = (
                _clean_members(node) if is_object else [("", value) for value in node]
            )
            chunks.append("{" if is_object else "[")
            stack.append(("}" if is_object else "]",))
            for index, (prefix, value) in reversed(list(enumerate(members))):
                stack += [value, (f",{prefix}" if index else prefix,)]
        else:
            chunks.append(node[0] if isinstance(node, tuple) else _clean_scalar(node))
    return "".join(chunks)


def _clean_members(node: dict) -> list[tuple[str, Any]]:
    cleaned: dict[str, Any] = {}
    for key, value in node.items():
        is_reserved = key.startswith(_RESERVED_PREFIXES)
        cleaned.setdefault(key if is_reserved else key.split(":", 1)[-1], value)
    return [(f"{_quote(key)}:", value) for key, value in cleaned.items()]


def _clean_scalar(node: Any) -> str:
    if not isinstance(node, str):
        return "null" if node is None else str(node).lower()
    if node.startswith("~f"):
        match = _TAGGED_NUMBER.fullmatch(node)
        return str(Decimal(match[1])) if match else _quote(node)
    return _quote(node[2:] if node.startswith("~") and len(node) > 1 else node)


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with '?' as Spark does."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _child_pointer(path: str, key: str | int) -> str:
    return f"{path}/{_replace_lone_surrogates(str(key)).replace('~', '~0').replace('/', '~1')}"


def _iter_children(node: dict | list) -> Iterable[tuple[str | int, Any]]:
    return node.items() if isinstance(node, dict) else enumerate(node)


def _iter_leaves(root: Any) -> Iterator[tuple]:
    stack = [("", root)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, str):
            yield path, "string", _replace_lone_surrogates(node), None
        elif isinstance(node, float):
            yield path, "number", None, node
        elif isinstance(node, dict | list):
            stack += reversed(
                [
                    (_child_pointer(path, key), value)
                    for key, value in _iter_children(node)
                ]
            )
        elif node is None:
            yield path, "null", None, None
        else:
            yield path, "boolean", str(node).lower(), None


def _iter_diff_paths(left_root: Any, right_root: Any) -> Iterator[str]:
    # An empty tuple is never a JSON value, so it serves as the sentinel for a missing key.
    stack = [("", left_root, right_root)]
    while stack:
        path, left, right = stack.pop()
        if type(left) is not type(right):
            yield path
        elif isinstance(left, dict):
            keys = reversed(left | right)
            stack += [
                (_child_pointer(path, k), left.get(k, ()), right.get(k, ()))
                for k in keys
            ]
        elif isinstance(left, list) and len(left) == len(right):
            stack += [
                (_child_pointer(path, i), left[i], right[i])
                for i in reversed(range(len(left)))
            ]
        elif left != right and not _scalars_equivalent(left, right):
            yield path


def _scalars_equivalent(left: Any, right: Any) -> bool:
    if isinstance(left, str):
        return unicodedata.normalize("NFC", left) == unicodedata.normalize("NFC", right)
    return isinstance(left, float) and math.isclose(
        left, right, rel_tol=RELATIVE_TOLERANCE
    )
