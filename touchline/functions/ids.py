"""Match ids and message keys as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX32 = r"^[0-9a-fA-F]{32}$"
_UUID_GROUPS = r"^(.{8})(.{4})(.{4})(.{4})(.{12})$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_uuid(c: Column | str) -> Column:
    """32 hex digits to lower-case 8-4-4-4-12 UUID text.

    No version bits are set.  Other 32-character text becomes NULL; NULL and
    text of any other length pass through unchanged.
    """
    col = _as_column(c)
    formatted = F.regexp_replace(F.lower(col), _UUID_GROUPS, "$1-$2-$3-$4-$5")
    return (
        F.when(F.length(col) != 32, col)
        .when(col.rlike(_HEX32), formatted)
        .otherwise(F.lit(None).cast("string"))
    )


def match_digest(season: Column | str, hometeam: Column | str,
                 awayteam: Column | str, date_text: Column | str) -> Column:
    """MD5 of season, home team, away team and the date text joined by ``-``.

    NULL parts are skipped, so a row with every part NULL hashes the empty
    string.  The league code is not part of the digest: one match filed
    under two leagues gets one id, which is why the table key holds both.
    """
    return F.md5(F.concat_ws("-", _as_column(season), _as_column(hometeam),
                             _as_column(awayteam), _as_column(date_text)))


def match_id(season: Column | str = "season", hometeam: Column | str = "hometeam",
             awayteam: Column | str = "awayteam", date_text: Column | str = "date") -> Column:
    """The match id: the match digest written as UUID text.

    An MD5 digest is always 32 lower-case hex digits, so it is grouped
    directly (the same result as :func:`format_uuid`, with one digest per row).
    """
    digest = match_digest(season, hometeam, awayteam, date_text)
    return F.regexp_replace(digest, _UUID_GROUPS, "$1-$2-$3-$4-$5")


def message_key(date_text: Column | str, hometeam: Column | str,
                awayteam: Column | str) -> Column:
    """Message key ``date_home_away`` from cleaned (never NULL) text."""
    return F.concat_ws("_", _as_column(date_text), _as_column(hometeam),
                       _as_column(awayteam))
