"""Lenient number parsing as column expressions.

Match files and messages carry numbers as text in many shapes: ``2``,
``2.0``, `` 2 ``, ``n/a``, ``inf``.  These helpers accept any decimal number
(optionally with an exponent) after stripping white space and turn
everything else into NULL, so one bad field never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Words such as "inf" or "nan" and
# type suffixes such as "1d" are rejected.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same, with surrounding white space allowed; group 1 is the number.
_PADDED_NUMBER = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Most numbers look like this and need no search for white space, which costs much more.
_PLAIN_NUMBER = r"^[0-9]{1,9}(\.[0-9]{1,9})?\z"

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(d: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def number_text(c: Column | str) -> Column:
    """Text to double, for plain numbers with one cheap match; NULL unless the text,
    stripped of white space, is a decimal number.  Huge exponents give
    infinity, which :func:`finite_or_null` clears."""
    text = _as_column(c).cast("string")
    found = F.nullif(F.regexp_extract(text, _PADDED_NUMBER, 1), F.lit(""))
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).otherwise(found.try_cast("double"))


def finite_or_null(d: Column) -> Column:
    """The double itself when finite, else NULL (NaN and infinities compare
    false against infinity)."""
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def int_or_null(d: Column) -> Column:
    """A double truncated toward zero to int; NULL when outside the int range
    (or NaN or infinite)."""
    return F.when((d > F.lit(_INT_MIN - 1)) & (d < F.lit(_INT_MAX + 1)), d.cast("int"))


def lenient_double(c: Column | str) -> Column:
    """Text to double; empty, junk or non-finite text gives NULL.

    For many columns at once prefer :func:`number_text` in one projection
    and :func:`finite_or_null` in the next, so the match runs once per field.
    """
    return finite_or_null(number_text(c))


def lenient_int(c: Column | str) -> Column:
    """Text to int through a double, truncated toward zero.

    ``"1.0"`` gives 1, ``" 2.9 "`` 2 and ``"-2.9"`` -2.  Empty, junk,
    non-finite or out-of-int-range text gives NULL.
    """
    return int_or_null(number_text(c))


def is_bad_number(c: Column | str) -> Column:
    """True for present text that is not a finite decimal number."""
    col = _as_column(c)
    return col.isNotNull() & lenient_double(col).isNull()


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Double quotient; NULL when the divisor is 0 or NULL or the numerator NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
