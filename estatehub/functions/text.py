"""String cleaning and validation. Each function takes a Column or a column name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(value: Column | str) -> Column:
    """Convert empty strings to null. Whitespace is preserved."""
    return F.nullif(value, F.lit(""))


def trimmed(value: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(value))


def is_blank(value: Column | str) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return trimmed(value).isNull()


def digits(value: Column | str) -> Column:
    """Extract the ASCII digits, e.g. 42 from ``[I:42]``, or return null if there are none."""
    return empty_to_null(F.regexp_replace(value, "[^0-9]", ""))


def bare_org_number(value: Column | str) -> Column:
    """Strip spaces, dashes and the VAT suffix from an org number, keeping any country prefix."""
    return empty_to_null(F.regexp_replace(value, " |-|MVA", ""))


def basic_plane(value: Column | str) -> Column:
    """Remove characters above U+FFFF, which three-byte UTF-8 database columns reject."""
    return F.regexp_replace(value, r"[\x{10000}-\x{10FFFF}]", "")


def cut(value: Column | str, width: int) -> Column:
    """Truncate the string to fit a destination column of `width` characters."""
    return F.substring(value, 1, width)


def is_email(value: Column | str, needs_suffix: bool = False) -> Column:
    """Check that the string has an '@', a later '.' and no '/' (the shared mailbox separator).

    If `needs_suffix` is set, at least one character must follow that '.'.
    """
    # Unlike LIKE, possessive quantifiers never backtrack, so long invalid values are cheap to check.
    suffix = "[^/]++" if needs_suffix else "[^/]*+"
    return F.rlike(value, F.lit(rf"^[^@/]*+@[^./]*+\.{suffix}\z"))


def first_quoted(value: Column | str) -> Column:
    """The first translation in a label such as ``NO:"Åpen";US:"Open";``, else the label itself."""
    return F.coalesce(empty_to_null(F.split_part(value, F.lit('"'), F.lit(2))), value)


def without_language_frame(value: Column | str) -> Column:
    """Strip a label's leading ``NO:"`` and trailing ``";``, keeping any other translations."""
    return F.regexp_replace(value, r'^NO:"|";\z', "")


def label_by_keyword(value: Column | str, labels: Mapping[str, str]) -> Column:
    """Return the label of the first keyword found in the lowercased string, or null."""
    lowercased = F.lower(value)
    return F.coalesce(
        *(F.when(lowercased.contains(word), label) for word, label in labels.items())
    )


def percent_escaped(value: Column | str) -> Column:
    """Percent-encode the string as a URL path segment, using RFC 3986 rather than form encoding."""
    escaped = F.url_encode(value)
    for form_encoded, path_encoded in {"+": "%20", "*": "%2A", "%7E": "~"}.items():
        escaped = F.replace(escaped, F.lit(form_encoded), F.lit(path_encoded))
    return escaped


def composed(value: Column | str) -> Column:
    """Normalize the string to Unicode NFC using the ICU library bundled with Spark.

    Spark only allows this call in projections and filters.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    method = F.lit("compose")
    may_need_normalization = F.rlike(value, F.lit(r"[^\x00-\x{2FF}]"))
    return F.coalesce(
        F.when(
            may_need_normalization, F.reflect(normalizer, method, value, F.lit(False))
        ),
        value,
    )
