"""Mending the keyed match table: matches under a wrong league, and old matches that the normal load leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import match_id, parse_match_date
from touchline.operators.maintenance import latest_per_key
from touchline.operators.matches import clean_match_rows
from touchline.schema import MATCH_KEY, ODDS_COLUMNS, STORED_COLUMNS


def team_leagues(stored: DataFrame) -> DataFrame:
    """``season``, ``team`` and the ``league`` that most of its matches of the season are filed under; none if several tie."""
    sides = F.explode(F.array_distinct(F.array("hometeam", "awayteam"))).alias("team")
    filed = stored.select("season", "div", sides).where("team IS NOT NULL").groupBy("season", "team", "div").count()
    # The most frequent league is the only one if it is both the first and the last of those.
    first = F.min(F.struct(-F.col("count"), "div"))["div"]
    last = F.max(F.struct("count", "div"))["div"]
    return filed.groupBy("season", "team").agg(F.when(first == last, first).alias("league"))


def repair_misfiled(stored: DataFrame) -> DataFrame:
    """``stored`` with every match filed under the league of both its teams, where they have the same.

    Where a moved match meets others of its new key, the one written last stays, whole;
    then one that was not moved, then the one from the smallest league code.  All other rows stay as they are.
    """
    leagues, rows = team_leagues(stored), stored
    for side in ("home", "away"):
        own = leagues.select(F.col("season").alias("_season"), F.col("team").alias("_team"), F.col("league").alias(f"_{side}"))
        rows = rows.join(own, F.col("season").eqNullSafe(F.col("_season")) & (F.col(f"{side}team") == F.col("_team")),
                         "left").drop("_season", "_team")
    moved = F.coalesce((F.col("_home") == F.col("_away")) & ~F.col("div").eqNullSafe(F.col("_home")), F.lit(False))
    rows = (rows.withColumns({"_moved": moved, "_from": F.col("div")})
            .withColumn("div", F.when(F.col("_moved"), F.col("_home")).otherwise(F.col("div"))))
    key = Window.partitionBy(*MATCH_KEY)
    place = F.row_number().over(key.orderBy(F.desc_nulls_last("written_at"), "_moved", "_from"))
    return (rows.withColumns({"_met": F.max("_moved").over(key), "_place": place})
            .where("NOT _met OR _place = 1").select(*stored.columns))


REPAIR_MISFILED_SQL = """
WITH f AS (SELECT season, team, div, count(*) AS n FROM (
             SELECT season, div, hometeam AS team FROM stored_matches
             UNION ALL SELECT season, div, awayteam FROM stored_matches WHERE awayteam IS DISTINCT FROM hometeam)
           WHERE team IS NOT NULL GROUP BY ALL),
l AS (SELECT season, team, CASE WHEN count(*) = 1 THEN min(div) END AS league
      FROM (SELECT *, rank() OVER (PARTITION BY season, team ORDER BY n DESC) AS r FROM f) WHERE r = 1 GROUP BY ALL),
m AS (SELECT s.*, h.league AS new_div, coalesce(h.league = a.league AND s.div IS DISTINCT FROM h.league, false) AS moved
      FROM stored_matches AS s
      LEFT JOIN l AS h ON h.season IS NOT DISTINCT FROM s.season AND h.team = s.hometeam
      LEFT JOIN l AS a ON a.season IS NOT DISTINCT FROM s.season AND a.team = s.awayteam),
k AS (SELECT * REPLACE (CASE WHEN moved THEN new_div ELSE div END AS div), div AS old_div FROM m),
p AS (SELECT *, bool_or(moved) OVER (PARTITION BY season, div, date, match_id) AS met,
             row_number() OVER (PARTITION BY season, div, date, match_id
                                ORDER BY written_at DESC NULLS LAST, moved, old_div NULLS FIRST) AS place FROM k)
SELECT * EXCLUDE (new_div, moved, old_div, met, place) FROM p WHERE NOT met OR place = 1
"""


def day_first_date(text: Column) -> Column:
    """``dd/MM/yy`` text to DATE, with the years 70 to 99 in the twentieth century; NULL unless it names a real day."""
    century = F.when(F.substring(text, 7, 2) >= "70", "19").otherwise("20")
    iso = F.concat(century, F.substring(text, 7, 2), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"), parse_match_date(iso))


def season_of(day: Column) -> Column:
    """The season that a day falls in, from July to June, as ``2003/2004``."""
    begin = F.year(F.add_months(day, -6))
    return F.concat_ws("/", begin.cast("string"), (begin + 1).cast("string"))


def recovered_matches(raw: DataFrame, held: DataFrame) -> DataFrame:
    """The matches among the ``raw`` file rows that the normal load leaves out, for want of a season
    or a date in its layout, and whose keys the keyed table ``held`` lacks.

    Of lines with one key the last counts: ``source_file`` and ``line_no`` come with each match.
    """
    cleaned = clean_match_rows(raw, keep=("source_file", "line_no"))
    usual = parse_match_date("date")
    dated = cleaned.where((F.col("season") == "") | usual.isNull()).withColumn(
        "date", F.coalesce(usual, day_first_date(F.col("date")))).where("date IS NOT NULL AND div != ''")
    named = dated.withColumn("season", F.when(F.col("season") == "", season_of(F.col("date"))).otherwise(F.col("season")))
    keyed = named.withColumns({"match_id": match_id(date_text=F.date_format("date", "yyyy-MM-dd")),
                               "written_at": F.current_timestamp(),
                               **{c: F.col(c).cast("float") for c in ODDS_COLUMNS}})
    last = latest_per_key(keyed.select("source_file", "line_no", *STORED_COLUMNS), MATCH_KEY, ["source_file", "line_no"])
    return last.join(held.select(*MATCH_KEY), MATCH_KEY, "left_anti").select("source_file", "line_no", *STORED_COLUMNS)
