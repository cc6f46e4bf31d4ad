"""What a league season should hold and how strong its teams were.

A league season is a double round robin: every team plays every other team
once at home.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import is_blank

FIXTURE = ["season", "div", "hometeam", "awayteam"]


def missing_fixtures(stored: DataFrame, docs: DataFrame) -> DataFrame:
    """Fixtures without a stored match, and whether the document log holds one.

    A league season's teams are those of its stored matches.  A match id stored
    more than once may be filed under a wrong league, so such rows name no teams,
    though their fixtures count as stored.
    """
    certain = (stored.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("rows"), F.any_value(F.struct(*FIXTURE)).alias("match"))
        .where("rows = 1").select("match.*"))
    teams = (certain.select("season", "div", F.explode(F.array("hometeam", "awayteam")).alias("team"))
             .distinct().where(~is_blank("team")))
    fixtures = (teams.withColumnRenamed("team", "hometeam")
                .join(teams.withColumnRenamed("team", "awayteam"), ["season", "div"])
                .where("hometeam <> awayteam"))
    logged = docs.select(*FIXTURE).distinct().withColumn("in_log", F.lit(True))
    return (fixtures.join(stored, FIXTURE, "left_anti").join(logged, FIXTURE, "left")
            .select(*FIXTURE, F.coalesce("in_log", F.lit(False)).alias("in_log")))


MISSING_FIXTURES_SQL = r"""
WITH certain AS (
  SELECT * FROM stored_matches WHERE match_id IN (SELECT match_id FROM stored_matches GROUP BY 1 HAVING count(*) = 1)),
teams AS (
  SELECT season, div, hometeam AS team FROM certain WHERE regexp_matches(hometeam, '\S')
  UNION SELECT season, div, awayteam FROM certain WHERE regexp_matches(awayteam, '\S'))
SELECT h.season, h.div, h.team AS hometeam, a.team AS awayteam,
       EXISTS (SELECT 1 FROM match_documents d WHERE d.season = h.season AND d.div = h.div
               AND d.hometeam = h.team AND d.awayteam = a.team) AS in_log
FROM teams h JOIN teams a ON h.season = a.season AND h.div = a.div AND h.team <> a.team
WHERE NOT EXISTS (SELECT 1 FROM stored_matches s WHERE s.season = h.season AND s.div = h.div
                  AND s.hometeam = h.team AND s.awayteam = a.team)
"""


def team_ratings(stored: DataFrame, weight: float = 1.0) -> DataFrame:
    """Each team's rating in goals per league season, and the season's home advantage.

    Ridge regression: a match's goal difference is the home advantage plus the
    home team's rating minus the away team's, and ``weight`` holds ratings near 0.
    Matches are first summed per pair of teams, so that what one task solves
    grows with the teams of a league season, not with its rows.
    """
    if weight <= 0:
        raise ValueError("weight must be above 0")

    def rate(pairs: pd.DataFrame) -> pd.DataFrame:
        codes, teams = pd.factorize(pd.concat([pairs["hometeam"], pairs["awayteam"]]))
        n, size = len(pairs), len(teams)
        # One row per pair: 1 for the home advantage, then 1 for the home team and -1 for the away team.
        design = np.zeros((n, size + 1))
        design[:, size] = 1
        design[np.arange(n), codes[:n]] = 1
        design[np.arange(n), codes[n:]] = -1
        matches = pairs["matches"].to_numpy(float)
        square = design.T @ (design * matches[:, None]) + np.diag([weight] * size + [0.0])
        found = np.linalg.solve(square, design.T @ pairs["difference"].to_numpy(float))
        return pd.DataFrame({
            "season": pairs["season"].iloc[0], "div": pairs["div"].iloc[0], "team": teams,
            "played": np.bincount(codes, np.tile(matches, 2), size).astype("int64"),
            "rating": found[:size], "home_advantage": found[size]})

    pairs = (stored.where("hometeam <> awayteam AND fthg IS NOT NULL AND ftag IS NOT NULL")
             .groupBy(*FIXTURE).agg(F.count(F.lit(1)).alias("matches"),
                                    F.sum(F.col("fthg") - F.col("ftag")).alias("difference")))
    return pairs.groupBy("season", "div").applyInPandas(
        rate, "season string, div string, team string, played bigint, rating double, home_advantage double")
