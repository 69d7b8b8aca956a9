"""Parse numbers from strings. Parsing is lenient in the live layer and strict in the batch layer."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

from groundswell.functions.text import WHITE_SPACE, or_default

_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_LENIENT_NUMBER = (
    rf"\A{WHITE_SPACE}*+([+-]?(?:{_DECIMAL}|(?i:infinity|inf))){WHITE_SPACE}*+\z"
)
_PLAIN_NUMBER = r"\A\s*+([+-]?[0-9]++)(?:\.[0-9]*+)?\s*+\z"


def _extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or null if there is no match, to avoid an expensive failed cast later."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def _fits_long(number: Column) -> Column:
    return (number >= -(2.0**63)) & (number < 2.0**63)


def parse_lenient_double(text: Column) -> Column:
    """Parse a double, allowing surrounding whitespace, exponents, underscores and ``inf`` or ``infinity``.

    Null or empty input returns 0. Any other format returns null, including ``nan`` and the Java
    literals ``1d`` and ``0x1p3`` that a plain cast would accept.
    """
    numeric_text = _extract_or_null(or_default(text, "0"), _LENIENT_NUMBER)
    return replace(numeric_text, lit("_")).try_cast("double")


def is_infinite(text: Column) -> Column:
    """Check whether :func:`parse_lenient_double` yields an infinite value. Never returns null."""
    # Infinity requires "inf", an exponent or over 308 digits, so this pre-check skips parsing for most rows.
    may_be_infinite = reduce(
        or_, (text.contains(letter) for letter in "eEfF"), octet_length(text) > 308
    )
    return (
        text.isNotNull()
        & may_be_infinite
        & F.abs(parse_lenient_double(text)).eqNullSafe(math.inf)
    )


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    return when(_fits_long(number), number.cast("long"))


def plain_long(text: Column) -> Column:
    """Parse a plain signed decimal as a long, truncating any fraction. Other formats and overflows return null."""
    return _extract_or_null(text, _PLAIN_NUMBER).try_cast("long")


def is_integer_text(text: Column) -> Column:
    """Check whether the entire string is ASCII digits with an optional leading minus sign."""
    return text.rlike(r"\A-?[0-9]++\z")
