"""Text cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (spaces, tabs, line breaks,
# Unicode spaces).  ``trim`` alone removes only the space character.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_text(c: Column | str) -> Column:
    """Text without surrounding white space; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def clean_text(c: Column | str) -> Column:
    """Stripped text where NULL (an absent field) becomes the empty string."""
    return F.coalesce(strip_text(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    return F.coalesce(strip_text(c), F.lit("")) == F.lit("")


def fold_case(c: Column | str) -> Column:
    """Case-folded text for case-insensitive comparison of any Unicode letter.

    Capitals merge letters with several small forms; the capital sharp s is
    the one letter that they leave apart from its usual spelling.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(F.upper(col), F.lit("\u1e9e"), F.lit("SS"))
