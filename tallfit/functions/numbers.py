"""Strict parsing of decimal text into doubles.

Text point files are parsed with one rule everywhere: a number is an optional
sign, digits, an optional point followed by digits, and an optional exponent.
``NaN``, ``Infinity``, hexadecimal forms, comma decimals and type suffixes are
rejected, as are values whose magnitude overflows a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal token: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# ASCII white space: space, tab, CR, LF, FF, VT. Java's \s matches exactly these.
ASCII_BLANK = r"\s"

_MAX_DOUBLE = 1.7976931348623157e308


def is_finite(value: Column) -> Column:
    """True for a double that is neither NaN nor infinite (NULL stays NULL)."""
    return value.between(-_MAX_DOUBLE, _MAX_DOUBLE)


def finite_decimal(token: Column) -> Column:
    """Parse one token; NULL unless it is a finite decimal number."""
    value = F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))
    return F.when(is_finite(value), value)


def non_blank_fields(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    return F.regexp_extract_all(text, F.lit(r"(\S+)"), 1)


def parse_decimal_array(tokens: Column) -> Column:
    """Parse an array of tokens; NULL if any token is not a finite decimal."""
    values = F.transform(tokens, finite_decimal)
    return F.when(F.forall(values, lambda v: v.isNotNull()), values)

# The same rules for check SQL run by DuckDB (RE2 patterns): a finite-decimal token,
# one ASCII white-space character, and one non-white-space character.
SQL_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
SQL_BLANK = r"[ \t\r\n\f\x0B]"
SQL_NON_BLANK = r"[^ \t\r\n\f\x0B]"
