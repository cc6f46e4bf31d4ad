"""Upkeep of the two match stores: de-duplication, reconciliation,
score-correction and id-collision reports, and retention.

"Latest version per key" is computed as ``max(struct(order..., row...))``
per key.  Unlike a ``row_number`` window, this aggregate is combined
map-side: a key that holds a third of all rows (such as every malformed
message, which shares one id) is reduced to one row per task before the
shuffle, so no task receives a hot key's raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import parse_match_date
from touchline.schema import DOCUMENT_COLUMNS, MATCH_KEY, STORED_COLUMNS


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULL equal to NULL): the row greatest in ``order``.

    Columns keep their input order.  ``order`` must be a total order within
    a key for the choice to be deterministic.
    """
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(f"`{o}`").alias(f"_order{i}") for i, o in enumerate(order)],
                      *[F.col(f"`{c}`") for c in rest])
    best = df.groupBy(*[F.col(f"`{k}`") for k in key]).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"`{c}`") if c in key else F.col("_best")[c].alias(c)
                         for c in df.columns])


def dedupe_match_log(docs: DataFrame) -> DataFrame:
    """One document per (season, div, date, match_id): the latest processed,
    ties to the greatest document id.  The id alone never merges rows."""
    return latest_per_key(docs.select(*DOCUMENT_COLUMNS), MATCH_KEY, ["processing_ts", "doc_id"])


# Documents store their processing time this far ahead of the clock.
LOG_CLOCK_AHEAD = "INTERVAL 7 HOURS"


def restore_matches(backup: DataFrame, docs: DataFrame) -> DataFrame:
    """The keyed match table rebuilt from a ``backup`` of it and the document log.

    Every key of either has one row, the version written last, taken whole.
    At equal times a document wins over the backup, then the greatest document
    id.  Documents without a real date, season or league are left out.
    """
    types = {f.name: f.dataType for f in backup.schema.fields}
    logged = (docs.withColumn("date", parse_match_date("date"))
              .withColumn("written_at", F.col("processing_ts") - F.expr(LOG_CLOCK_AHEAD))
              .dropna(subset=["date", "season", "div"]))
    versions = backup.select(*STORED_COLUMNS, F.lit(False).alias("logged"),
                             F.lit(None).cast("string").alias("doc_id")).unionByName(
        logged.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in STORED_COLUMNS],
                      F.lit(True).alias("logged"), "doc_id"))
    return latest_per_key(versions, MATCH_KEY, ["written_at", "logged", "doc_id"]).select(*STORED_COLUMNS)


DEDUPE_MATCH_LOG_SQL = """
SELECT * FROM match_documents
QUALIFY row_number() OVER (PARTITION BY season, div, date, match_id
                           ORDER BY processing_ts DESC, doc_id DESC) = 1
"""


def reconcile_sinks(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Which match keys the document log and the keyed table hold, and whether
    their full-time scores agree (NULL equals NULL)."""
    keyed = docs.select("season", "div", parse_match_date("date").alias("date"), "match_id",
                        "fthg", "ftag", "processing_ts", "doc_id")
    keyed = keyed.where(F.col("date").isNotNull() & F.col("season").isNotNull()
                        & F.col("div").isNotNull())
    log = latest_per_key(keyed, MATCH_KEY, ["processing_ts", "doc_id"]).select(
        *MATCH_KEY, F.col("fthg").alias("log_fthg"), F.col("ftag").alias("log_ftag"),
        F.lit(True).alias("_in_log"))
    table = stored.select(*MATCH_KEY, F.col("fthg").alias("table_fthg"),
                          F.col("ftag").alias("table_ftag"), F.lit(True).alias("_in_table"))
    both = log.join(table, MATCH_KEY, "full_outer")
    same = (F.col("log_fthg").eqNullSafe(F.col("table_fthg"))
            & F.col("log_ftag").eqNullSafe(F.col("table_ftag")))
    status = (F.when(F.col("_in_table").isNull(), F.lit("log_only"))
              .when(F.col("_in_log").isNull(), F.lit("table_only"))
              .when(same, F.lit("same")).otherwise(F.lit("score_differs")))
    return both.select(*MATCH_KEY, status.alias("status"),
                       "log_fthg", "log_ftag", "table_fthg", "table_ftag")


RECONCILE_SINKS_SQL = """
WITH l AS (
  SELECT season, div, d AS date, match_id, fthg, ftag FROM (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
    FROM match_documents)
  WHERE d IS NOT NULL AND season IS NOT NULL AND div IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, div, d, match_id ORDER BY processing_ts DESC, doc_id DESC) = 1)
SELECT coalesce(l.season, t.season) AS season, coalesce(l.div, t.div) AS div,
       coalesce(l.date, t.date) AS date, coalesce(l.match_id, t.match_id) AS match_id,
       CASE WHEN t.match_id IS NULL THEN 'log_only' WHEN l.match_id IS NULL THEN 'table_only'
            WHEN l.fthg IS NOT DISTINCT FROM t.fthg AND l.ftag IS NOT DISTINCT FROM t.ftag THEN 'same'
            ELSE 'score_differs' END AS status,
       l.fthg AS log_fthg, l.ftag AS log_ftag, t.fthg AS table_fthg, t.ftag AS table_ftag
FROM l FULL OUTER JOIN stored_matches t
  ON l.season = t.season AND l.div = t.div AND l.date = t.date AND l.match_id = t.match_id
"""


def score_corrections(keyed_messages: DataFrame) -> DataFrame:
    """Match keys whose full-time score changed between versions on the topic.

    Input: decoded, keyed messages with ``season, div, date`` (parsed),
    ``match_id``, ``fthg``, ``ftag``, ``partition`` and ``offset``.  Messages
    with an incomplete key or an unknown goal are ignored.  Planned as two
    additive aggregates, first per (key, score) and then per key, so a
    heavily replayed match is combined map-side.
    """
    rows = keyed_messages.where(
        F.col("date").isNotNull() & F.col("season").isNotNull() & F.col("div").isNotNull()
        & F.col("fthg").isNotNull() & F.col("ftag").isNotNull())
    position = F.struct("offset", "partition")
    per_score = (rows.groupBy(*MATCH_KEY, "fthg", "ftag")
                 .agg(F.count(F.lit(1)).alias("n"), F.min(position).alias("lo"),
                      F.max(position).alias("hi")))
    score = F.struct("fthg", "ftag")
    per_key = (per_score.groupBy(*MATCH_KEY)
               .agg(F.sum("n").alias("versions"), F.count(F.lit(1)).alias("scores"),
                    F.min_by(score, "lo").alias("first"), F.max_by(score, "hi").alias("last")))
    return per_key.where(F.col("scores") >= 2).select(
        *MATCH_KEY, "versions", "scores",
        F.col("first.fthg").alias("first_fthg"), F.col("first.ftag").alias("first_ftag"),
        F.col("last.fthg").alias("last_fthg"), F.col("last.ftag").alias("last_ftag"))


def id_collisions(stored: DataFrame) -> DataFrame:
    """Match ids held under more than one key, with their sorted leagues and seasons.

    The sets hold distinct leagues and seasons of one id, bounded by the
    number of leagues and seasons, and are combined map-side.
    """
    return (stored.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("div")).alias("divs"),
                 F.array_sort(F.collect_set("season")).alias("seasons"))
            .where(F.col("rows") > 1))


ID_COLLISIONS_SQL = """
SELECT match_id, CAST(count(*) AS BIGINT) AS rows, list_sort(list_distinct(list(div))) AS divs,
       list_sort(list_distinct(list(season))) AS seasons
FROM stored_matches GROUP BY match_id HAVING count(*) > 1
"""

DEFAULT_AS_OF = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
ONE_YEAR_SECONDS = 31_536_000


def expire_rows(stored: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                ttl_seconds: int = ONE_YEAR_SECONDS) -> DataFrame:
    """Rows still alive at ``as_of``: written less than ``ttl_seconds`` before it.

    The match date plays no part; a row written exactly ``ttl_seconds``
    before ``as_of`` has expired.  ``as_of`` without a zone is UTC.  The
    cut-off is a timestamp literal, so the filter is pushed into the scan
    and row groups written before it are skipped.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = as_of - dt.timedelta(seconds=ttl_seconds)
    return stored.where(F.col("written_at") > F.lit(cutoff)).select(*STORED_COLUMNS)


EXPIRE_KEYED_MATCHES_SQL = """
SELECT * FROM stored_matches
WHERE written_at + INTERVAL 31536000 SECOND > TIMESTAMPTZ '2025-02-01 00:00:00+00'
"""
