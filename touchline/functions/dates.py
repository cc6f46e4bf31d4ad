"""Match date parsing as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, dash, two digits, dash, two digits.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_match_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to DATE; NULL unless it names a real calendar day.

    Short forms (``2020-1-5``), other layouts (``14/08/93``), padding and
    impossible days (``2019-02-30``) all give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


# Two-digit years 69-99 are read as 1969-1999 and 00-68 as 2000-2068 (the
# POSIX rule); Spark alone would read every two-digit year as 20xx.
TWO_DIGIT_YEAR_PIVOT = 2068


def _parse_with(col: Column, fmt: str) -> Column:
    if fmt == "yyyy-MM-dd":
        return parse_match_date(col)
    parsed = F.try_to_date(col, fmt)
    if "yy" in fmt and "yyyy" not in fmt:
        parsed = F.when(F.year(parsed) > TWO_DIGIT_YEAR_PIVOT,
                        F.add_months(parsed, -1200)).otherwise(parsed)
    return parsed


def coerce_dates(c: Column | str, formats: Sequence[str] = ("yyyy-MM-dd",)) -> Column:
    """Text to DATE by the first of ``formats`` that parses; NULL when none does.

    Each row is parsed on its own, so the result never depends on row order.
    """
    col = F.col(c) if isinstance(c, str) else c
    parsed = [_parse_with(col, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
