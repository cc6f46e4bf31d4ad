"""Match result measures and labels as column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-time result codes and their readable names.
RESULT_LABELS = {"H": "Home Win", "A": "Away Win", "D": "Draw"}


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_goals(home: Column | str = "fthg", away: Column | str = "ftag") -> Column:
    """Home plus away goals; NULL if either side is unknown."""
    return _as_column(home) + _as_column(away)


def result_flag(ftr: Column | str, code: str) -> Column:
    """1 when the result code equals ``code`` exactly (case-sensitive), else 0."""
    return _as_column(ftr).eqNullSafe(F.lit(code)).cast("int")


def result_flags(ftr: Column | str = "ftr") -> dict[str, Column]:
    """The three 0/1 result columns; never NULL, not checked against goals."""
    return {
        "homewinflag": result_flag(ftr, "H"),
        "awaywinflag": result_flag(ftr, "A"),
        "drawflag": result_flag(ftr, "D"),
    }


def label_codes(c: Column | str, labels: Mapping[str, str] = RESULT_LABELS,
                pass_through: bool = False) -> Column:
    """Map codes to labels; unknown codes give NULL, or themselves with ``pass_through``."""
    col = _as_column(c)
    pairs = [F.lit(x) for kv in labels.items() for x in kv]
    looked_up = F.try_element_at(F.create_map(*pairs), col)
    return F.coalesce(looked_up, col) if pass_through else looked_up
