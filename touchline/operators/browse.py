"""Newest-first views, paging and search.

The "newest n" fetch is a global top-k: Spark plans ``orderBy().limit(n)``
as a per-partition top-k followed by one merge of at most ``n`` rows per
task, so no task ever sorts the whole table.  Ranks are numbered only after
the cut, over at most ``n`` rows.  Every order has a total tie-break so the
result never depends on how rows fall into partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import fold_case, parse_match_date
from touchline.operators.dashboard import zero_fill_measures
from touchline.schema import DOCUMENT_COLUMNS, STORED_COLUMNS


def newest_document_order() -> list[Column]:
    """Newest match date first (unparseable last), then league, id and document id."""
    return [
        parse_match_date("date").desc_nulls_last(),
        F.col("div").asc_nulls_last(),
        F.col("match_id").asc_nulls_last(),
        F.col("doc_id").asc_nulls_last(),
    ]


def _ranked_top(df: DataFrame, order: list[Column], n: int, rank_type: str) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank."""
    top = df.orderBy(*order).limit(n)
    # The window runs over at most n rows left by the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast(rank_type).alias("rank"), "*")


def latest_matches(docs: DataFrame, n: int = 10000) -> DataFrame:
    """The newest ``min(n, rows)`` documents by match date, with their rank."""
    ranked = _ranked_top(docs.select(*DOCUMENT_COLUMNS), newest_document_order(), n, "bigint")
    return ranked.select("rank", *DOCUMENT_COLUMNS)


LATEST_MATCHES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d DESC NULLS LAST, div ASC NULLS LAST, match_id, doc_id) AS BIGINT) AS rank,
       * EXCLUDE (d)
FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d, *
      FROM match_documents)
QUALIFY rank <= 10000
"""


def paginate_matches(docs: DataFrame, n: int = 10000, size: int = 100, page: int = 1) -> DataFrame:
    """One 1-based page of the newest-matches view; a page past the end is empty."""
    if size not in (50, 100, 200, 500, 1000):
        raise ValueError("size must be one of 50, 100, 200, 500, 1000")
    if page < 1:
        raise ValueError("page is 1-based")
    first = (page - 1) * size
    last = min(page * size, n)
    cols = ["rank", "doc_id", "date", "season", "div", "hometeam", "awayteam", "fthg", "ftag", "ftr"]
    if last <= first:
        return latest_matches(docs, 1).select(*cols).limit(0)
    return latest_matches(docs, last).where(F.col("rank") > first).select(*cols)


def next_page(docs: DataFrame, after: Mapping[str, Any] | None = None, size: int = 100) -> DataFrame:
    """The ``size`` newest documents after the row ``after``, the last one of the page before (None: the first page).

    Pages follow from the last row seen and not from a row count, so a deep page costs what
    the first one does: rows up to ``after`` are filtered out, and only ``size`` rows per task are sorted.
    Documents that arrive meanwhile neither repeat nor move a row on later pages.
    """
    names = ["day", "div", "match_id", "doc_id"]
    rows = docs.select(parse_match_date("date").alias("day"), *DOCUMENT_COLUMNS)
    order = [F.col("day").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in names[1:]]]
    if after is not None:
        seen = {"day": parse_match_date(F.lit(after["date"])), **{c: F.lit(after[c]).cast("string") for c in names[1:]}}
        later, same = F.lit(False), F.lit(True)
        for c in names:
            beyond = F.col(c) < seen[c] if c == "day" else F.col(c) > seen[c]
            later = later | (same & seen[c].isNotNull() & F.coalesce(beyond, F.lit(True)))  # NULL comes last
            same = same & F.col(c).eqNullSafe(seen[c])
        rows = rows.where(later)
    return rows.orderBy(*order).limit(size).select(*DOCUMENT_COLUMNS)


def page_summary(docs: DataFrame, n: int = 10000, size: int = 100, page: int = 1) -> DataFrame:
    """Stored total, rows fetched, whether the cap cut anything, page count and rows shown."""
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    fetched = F.least(F.col("total"), F.lit(n).cast("bigint"))
    first_row = F.lit((page - 1) * size + 1).cast("bigint")
    last_row = F.least(F.lit(page * size).cast("bigint"), F.col("fetched"))
    return (total.withColumn("fetched", fetched)
            .select(
                "total", "fetched",
                (F.col("total") > F.lit(n)).alias("capped"),
                F.ceil(F.col("fetched") / F.lit(size)).cast("bigint").alias("pages"),
                F.when(first_row <= F.col("fetched"), first_row).alias("first_row"),
                F.when(first_row <= F.col("fetched"), last_row).alias("last_row"),
            ))


PAGE_SUMMARY_SQL = """
SELECT total, fetched, total > 10000 AS capped, CAST(ceil(fetched / 100.0) AS BIGINT) AS pages,
       CASE WHEN fetched >= 1 THEN CAST(1 AS BIGINT) END AS first_row,
       CASE WHEN fetched >= 1 THEN least(CAST(100 AS BIGINT), fetched) END AS last_row
FROM (SELECT CAST(count(*) AS BIGINT) AS total, least(CAST(count(*) AS BIGINT), 10000) AS fetched
      FROM match_documents)
"""


def dashboard_snapshot(docs: DataFrame, n: int = 10000) -> DataFrame:
    """The dashboard's analysis frame: the newest ``n`` documents (all when 0),
    dates parsed and missing measures set to zero."""
    cols = ["doc_id", "season", "div", "date", "hometeam", "awayteam", "fthg", "ftag", "ftr",
            "hthg", "htag", "htr", "hs", "as", "hst", "ast", "hf", "af", "hc", "ac", "hy", "ay",
            "hr", "ar", "psh", "psd", "psa", "match_id"]
    rows = docs if n == 0 else latest_matches(docs, n)
    rows = rows.select(*[F.col(f"`{c}`") for c in cols])
    filled = zero_fill_measures(rows).withColumn("date", parse_match_date("date"))
    return filled.select(*[F.col(f"`{c}`") for c in cols])


DASHBOARD_SNAPSHOT_SQL = f"""
SELECT doc_id, season, div,
       CASE WHEN regexp_full_match(l.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) END AS date, hometeam, awayteam,
       coalesce(fthg, 0) AS fthg, coalesce(ftag, 0) AS ftag, ftr, hthg, htag, htr,
       coalesce(hs, 0) AS hs, coalesce("as", 0) AS "as", coalesce(hst, 0) AS hst, coalesce(ast, 0) AS ast,
       coalesce(hf, 0) AS hf, coalesce(af, 0) AS af, coalesce(hc, 0) AS hc, coalesce(ac, 0) AS ac,
       coalesce(hy, 0) AS hy, coalesce(ay, 0) AS ay, coalesce(hr, 0) AS hr, coalesce(ar, 0) AS ar,
       CASE WHEN psh IS NULL OR isnan(psh) THEN 0.0 ELSE psh END AS psh,
       CASE WHEN psd IS NULL OR isnan(psd) THEN 0.0 ELSE psd END AS psd,
       CASE WHEN psa IS NULL OR isnan(psa) THEN 0.0 ELSE psa END AS psa,
       match_id
FROM ({LATEST_MATCHES_SQL}) AS l
"""


def league_recent_matches(stored: DataFrame, div: str, n: int = 100) -> DataFrame:
    """The newest ``n`` stored matches of one league across its seasons, with rank."""
    order = [F.col("date").desc_nulls_last(), F.col("match_id").asc_nulls_last(),
             F.col("season").asc_nulls_last()]
    rows = stored.where(F.col("div") == F.lit(div)).select(*STORED_COLUMNS)
    ranked = _ranked_top(rows, order, n, "int")
    return ranked.select("rank", *STORED_COLUMNS)


def search_matches(stored: DataFrame, text: str = "", start: Any = None, end: Any = None,
                   equals: Mapping[str, Any] | None = None) -> DataFrame:
    """Stored matches whose team names hold every token of ``text``, inside an
    inclusive date range and equal to ``equals`` on the given columns.

    Tokens are split on white space and matched as case-folded substrings
    of the home or the away team; an empty text matches every row.  Rows
    with a NULL date fail any date bound.  No relevance score is computed.
    """
    rows = stored
    for token in _tokens(text):
        folded = fold_case(F.lit(token))
        rows = rows.where(
            F.coalesce(F.contains(fold_case("hometeam"), folded), F.lit(False))
            | F.coalesce(F.contains(fold_case("awayteam"), folded), F.lit(False)))
    # Plain comparisons, so they reach the Parquet scan; NULL fails them.
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    for column, value in (equals or {}).items():
        rows = rows.where(F.col(f"`{column}`") == F.lit(value))
    return rows.select(*STORED_COLUMNS)


def _tokens(text: str | None) -> Sequence[str]:
    return [t for t in (text or "").split() if t]
