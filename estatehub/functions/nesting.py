"""Parse JSON that exceeds the 1,000-level nesting limit of Spark's parser.

The document is split into layers of `LAYER_DEPTH` levels, and each layer is validated separately.
In the top layer, each deeper subtree is replaced by a shallow placeholder that encodes its text.
Fields can then be extracted as usual, and values emitted as JSON have their subtrees restored
verbatim.
"""

from __future__ import annotations

import secrets

from estatehub.functions.documents import framed, is_whole

LAYER_DEPTH = 500
# Randomized per process so that input cannot be crafted to look like a placeholder.
_PLACEHOLDER = f"deep_{secrets.token_hex(8)}"
# Matches everything up to the next bracket outside a string literal, or else the bracket itself.
_TOKEN_PATTERN = r'(?s)(?:"(?:[^"\\]++|\\.)*+"?+|[^"\[\]{}]++)++|.'


def _split_points_sql() -> str:
    """Return SQL for the brackets in ``tokens`` that mark a layer boundary.

    Each has a token position, ``at``, and an ``opens`` flag. A bracket's depth is derived from
    its index among all brackets and its index among the opening or closing brackets.
    """
    indexed_tokens = (
        "transform(tokens, (token, n) -> struct(n + 1 AS at, token AS token))"
    )
    brackets = f"filter({indexed_tokens}, b -> b.token IN ('[', '{{', ']', '}}'))"
    rank_lambda = (
        "(b, n) -> struct(b.at AS at, b.token IN ('[', '{') AS opens, n AS before)"
    )
    ranked_brackets = f"transform({brackets}, {rank_lambda})"
    depth_exprs = {"b.opens": "2 * n - b.before", "NOT b.opens": "b.before - 2 * n - 1"}
    boundaries = (
        f"filter(filter({ranked_brackets}, b -> {predicate}),"
        f" (b, n) -> {depth} > 0 AND ({depth}) % {LAYER_DEPTH} = 0)"
        for predicate, depth in depth_exprs.items()
    )
    return f"sort_array({' || '.join(boundaries)})"


def _scan_state_sql(since: str, first: str, layers: str) -> str:
    """Return SQL for the accumulator state between two split points.

    `since` is the first token not yet assigned to a layer, and `first` is the first token of the
    subtree being removed from the top layer. `layers` is the stack of open layers, innermost first.
    """
    return f"struct({since} AS since, {first} AS first, {layers} AS layers)"


def _join_tokens_sql(first: str, end: str) -> str:
    return f"array_join(slice(tokens, {first}, {end} - {first}), '')"


def folded(text_sql: str) -> str:
    """Return SQL for a document's top layer, or null if a deeper layer is malformed or unclosed."""

    def current_layer_sql(end: str) -> str:
        return f"concat(scan.layers[0], {_join_tokens_sql('scan.since', end)})"

    encoded_subtree = f"""concat('["{_PLACEHOLDER}', hex({_join_tokens_sql("scan.first", "cut.at + 1")}), '{_PLACEHOLDER}"]')"""
    # A null propagates through all later concatenations, making the result null.
    placeholder = (
        f"IF({is_whole(framed(current_layer_sql('cut.at + 1')))},"
        f" IF(size(scan.layers) = 2, {encoded_subtree}, '[]'), NULL)"
    )
    push_layer = _scan_state_sql(
        "cut.at",
        "IF(size(scan.layers) = 1, cut.at, scan.first)",
        f"array('', {current_layer_sql('cut.at')}) || slice(scan.layers, 2, size(scan.layers))",
    )
    pop_layer = _scan_state_sql(
        "cut.at + 1",
        "scan.first",
        f"array(scan.layers[1] || {placeholder}) || slice(scan.layers, 3, size(scan.layers))",
    )
    initial = _scan_state_sql("1", "1", "array('')")
    merge = f"IF(cut.opens, {push_layer}, {pop_layer})"
    finish = f"IF(size(scan.layers) = 1, {current_layer_sql('size(tokens) + 1')}, NULL)"
    top_layer = f"aggregate({_split_points_sql()}, {initial}, (scan, cut) -> {merge}, scan -> {finish})"
    tokens = f"regexp_extract_all({text_sql}, r'{_TOKEN_PATTERN}', 0)"
    return f"transform(array({tokens}), tokens -> {top_layer})[0]"


def framed_at_any_depth(text_sql: str) -> str:
    """Return SQL like `framed`, falling back to the `folded` document only if parsing fails."""
    return f"coalesce({framed(text_sql)}, {framed(folded(text_sql))})"


def unfolded(json_sql: str) -> str:
    """Return SQL that restores the original subtrees in JSON from a `folded` document."""
    parts = rf"""split({json_sql}, r'\["{_PLACEHOLDER}|{_PLACEHOLDER}"\]')"""
    decode_lambda = "(part, n) -> IF(n % 2 = 1, string(unhex(part)), part)"
    return f"array_join(transform({parts}, {decode_lambda}), '')"
