"""League, team and betting analytics over the keyed match table.

Most team measures come from the *team view*: each match becomes two team
rows (home and away) in one pass with ``inline(array(home, away))``, so no
self-join or union re-reads the table.  Aggregates plan as partial + final
hash aggregates; windows are partitioned by a league season or a team
season, whose size is bounded by the fixture calendar, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import safe_divide, total_goals

# Team-view measures, each a (home column, away column) pair.
TEAM_MEASURES = {
    "goals_for": ("fthg", "ftag"),
    "goals_against": ("ftag", "fthg"),
    "shots": ("hs", "as"),
    "shots_on_target": ("hst", "ast"),
    "fouls": ("hf", "af"),
    "corners": ("hc", "ac"),
    "yellow": ("hy", "ay"),
    "red": ("hr", "ar"),
}


def _side(venue: str) -> Column:
    home = venue == "home"
    fields = [
        F.col("hometeam" if home else "awayteam").alias("team"),
        F.lit(venue).alias("venue"),
    ]
    for name, (h, a) in TEAM_MEASURES.items():
        fields.append(F.col(f"`{h if home else a}`").alias(name))
    win, loss = ("H", "A") if home else ("A", "H")
    fields += [
        F.col("ftr").eqNullSafe(win).cast("int").alias("win"),
        F.col("ftr").eqNullSafe("D").cast("int").alias("draw"),
        F.col("ftr").eqNullSafe(loss).cast("int").alias("loss"),
    ]
    return F.struct(*fields)


def team_view(stored: DataFrame, keep: Sequence[str] = ("season", "div", "date", "match_id")) -> DataFrame:
    """Two team rows per match: team, venue, the eight measures (NULL kept) and
    0/1 win, draw and loss from the full-time result."""
    return stored.select(*keep, F.inline(F.array(_side("home"), _side("away"))))


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def season_metrics(stored: DataFrame) -> DataFrame:
    """Matches, goals, mean goals and result counts per league season.

    Goals count only matches whose two scores are known; the mean is over
    those matches and NULL when there are none.
    """
    goals = total_goals("fthg", "ftag")
    return (stored.groupBy("season", "div")
            .agg(F.count(F.lit(1)).cast("int").alias("total_matches"),
                 F.sum(goals).cast("int").alias("total_goals"),
                 F.avg(goals).cast("float").alias("avg_goals"),
                 F.count_if(F.col("ftr") == "H").cast("int").alias("home_wins"),
                 F.count_if(F.col("ftr") == "A").cast("int").alias("away_wins"),
                 F.count_if(F.col("ftr") == "D").cast("int").alias("draws")))


SEASON_METRICS_SQL = """
SELECT season, div, CAST(count(*) AS INTEGER) AS total_matches,
       CAST(sum(fthg + ftag) AS INTEGER) AS total_goals,
       CAST(avg(fthg + ftag) AS FLOAT) AS avg_goals,
       CAST(count(*) FILTER (WHERE ftr = 'H') AS INTEGER) AS home_wins,
       CAST(count(*) FILTER (WHERE ftr = 'A') AS INTEGER) AS away_wins,
       CAST(count(*) FILTER (WHERE ftr = 'D') AS INTEGER) AS draws
FROM stored_matches GROUP BY season, div
"""


def _valid_prices(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in ("psh", "psd", "psa"):
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0)
    return df.where(cond)


def odds_metrics(stored: DataFrame) -> DataFrame:
    """Mean home, draw and away prices per league season and day (three valid prices only)."""
    return (_valid_prices(stored)
            .groupBy("season", "div", "date")
            .agg(F.avg(F.col("psh").cast("double")).cast("float").alias("avg_psh"),
                 F.avg(F.col("psd").cast("double")).cast("float").alias("avg_psd"),
                 F.avg(F.col("psa").cast("double")).cast("float").alias("avg_psa")))


ODDS_METRICS_SQL = """
SELECT season, div, date,
       CAST(avg(CAST(psh AS DOUBLE)) AS FLOAT) AS avg_psh,
       CAST(avg(CAST(psd AS DOUBLE)) AS FLOAT) AS avg_psd,
       CAST(avg(CAST(psa AS DOUBLE)) AS FLOAT) AS avg_psa
FROM stored_matches
WHERE psh > 0 AND psd > 0 AND psa > 0 AND NOT isnan(psh) AND NOT isnan(psd) AND NOT isnan(psa)
GROUP BY season, div, date
"""

_RUNNING = ["total_goals_for", "total_goals_against", "wins", "draws", "losses", "shots",
            "shots_on_target", "fouls", "corners", "yellow", "red"]
_DAILY_SOURCES = ["goals_for", "goals_against", "win", "draw", "loss", "shots",
                  "shots_on_target", "fouls", "corners", "yellow", "red"]


def team_metrics(stored: DataFrame) -> DataFrame:
    """Each team's running season totals up to and including each day it played.

    NULL counts as 0; totals restart each season.  The running sum runs over
    one team's days of one season, a partition bounded by the calendar.
    """
    daily = (team_view(stored).groupBy("team", "season", "date")
             .agg(*[F.sum(_z(src)).alias(dst) for src, dst in zip(_DAILY_SOURCES, _RUNNING)]))
    w = (Window.partitionBy("team", "season").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("team", "season", "date",
                        *[F.sum(c).over(w).cast("int").alias(c) for c in _RUNNING])


TEAM_VIEW_SQL = """
SELECT season, div, date, match_id, hometeam AS team, 'home' AS venue,
       fthg AS goals_for, ftag AS goals_against, hs AS shots, hst AS shots_on_target,
       hf AS fouls, hc AS corners, hy AS yellow, hr AS red,
       CAST(coalesce(ftr = 'H', false) AS INTEGER) AS win, CAST(coalesce(ftr = 'D', false) AS INTEGER) AS draw,
       CAST(coalesce(ftr = 'A', false) AS INTEGER) AS loss
FROM stored_matches
UNION ALL
SELECT season, div, date, match_id, awayteam, 'away', ftag, fthg, "as", ast, af, ac, ay, ar,
       CAST(coalesce(ftr = 'A', false) AS INTEGER), CAST(coalesce(ftr = 'D', false) AS INTEGER),
       CAST(coalesce(ftr = 'H', false) AS INTEGER)
FROM stored_matches
"""

TEAM_METRICS_SQL = f"""
WITH t AS ({TEAM_VIEW_SQL}),
d AS (SELECT team, season, date,
             sum(coalesce(goals_for, 0)) AS gf, sum(coalesce(goals_against, 0)) AS ga,
             sum(win) AS w, sum(draw) AS dr, sum(loss) AS l, sum(coalesce(shots, 0)) AS s,
             sum(coalesce(shots_on_target, 0)) AS st, sum(coalesce(fouls, 0)) AS f,
             sum(coalesce(corners, 0)) AS c, sum(coalesce(yellow, 0)) AS y, sum(coalesce(red, 0)) AS r
      FROM t GROUP BY team, season, date)
SELECT team, season, date,
  CAST(sum(gf) OVER w AS INTEGER) AS total_goals_for, CAST(sum(ga) OVER w AS INTEGER) AS total_goals_against,
  CAST(sum(w) OVER w AS INTEGER) AS wins, CAST(sum(dr) OVER w AS INTEGER) AS draws,
  CAST(sum(l) OVER w AS INTEGER) AS losses, CAST(sum(s) OVER w AS INTEGER) AS shots,
  CAST(sum(st) OVER w AS INTEGER) AS shots_on_target, CAST(sum(f) OVER w AS INTEGER) AS fouls,
  CAST(sum(c) OVER w AS INTEGER) AS corners, CAST(sum(y) OVER w AS INTEGER) AS yellow,
  CAST(sum(r) OVER w AS INTEGER) AS red
FROM d WINDOW w AS (PARTITION BY team, season ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_TEAM_TOTALS = ["goals_for", "goals_against", "wins", "draws", "losses", "shots",
                "shots_on_target", "fouls", "corners", "yellow", "red"]
_TEAM_TOTAL_SOURCES = ["goals_for", "goals_against", "win", "draw", "loss", "shots",
                       "shots_on_target", "fouls", "corners", "yellow", "red"]


def _team_totals(view: DataFrame, keys: Sequence[str]) -> DataFrame:
    return view.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("played"),
        *[F.sum(_z(src)).cast("bigint").alias(dst)
          for src, dst in zip(_TEAM_TOTAL_SOURCES, _TEAM_TOTALS)])


def team_stats_by_league(stored: DataFrame) -> DataFrame:
    """Matches played and totals of goals, results, shots, fouls, corners and
    cards per league, season and team (NULL counts as 0)."""
    return _team_totals(team_view(stored), ["div", "season", "team"])


TEAM_STATS_BY_LEAGUE_SQL = f"""
WITH t AS ({TEAM_VIEW_SQL})
SELECT div, season, team, CAST(count(*) AS BIGINT) AS played,
  CAST(sum(coalesce(goals_for, 0)) AS BIGINT) AS goals_for,
  CAST(sum(coalesce(goals_against, 0)) AS BIGINT) AS goals_against,
  CAST(sum(win) AS BIGINT) AS wins, CAST(sum(draw) AS BIGINT) AS draws, CAST(sum(loss) AS BIGINT) AS losses,
  CAST(sum(coalesce(shots, 0)) AS BIGINT) AS shots,
  CAST(sum(coalesce(shots_on_target, 0)) AS BIGINT) AS shots_on_target,
  CAST(sum(coalesce(fouls, 0)) AS BIGINT) AS fouls, CAST(sum(coalesce(corners, 0)) AS BIGINT) AS corners,
  CAST(sum(coalesce(yellow, 0)) AS BIGINT) AS yellow, CAST(sum(coalesce(red, 0)) AS BIGINT) AS red
FROM t GROUP BY div, season, team
"""


def dimension_totals(stored: DataFrame) -> DataFrame:
    """Appearances, goals scored and wins by league, by team and by season, in
    one pass (grouping sets).  A NULL value is a group of its own."""
    view = team_view(stored)
    grouped = (view.groupingSets([["div"], ["team"], ["season"]], "div", "team", "season")
               .agg(F.grouping_id("div", "team", "season").alias("_gid"),
                    F.count(F.lit(1)).alias("appearances"),
                    F.sum(_z("goals_for")).cast("bigint").alias("goals"),
                    F.sum("win").cast("bigint").alias("wins")))
    # grouping_id bits are (div, team, season); a set bit means "not grouped".
    level = (F.when(F.col("_gid") == 3, F.lit("div"))
             .when(F.col("_gid") == 5, F.lit("team"))
             .otherwise(F.lit("season")))
    value = (F.when(F.col("_gid") == 3, F.col("div"))
             .when(F.col("_gid") == 5, F.col("team"))
             .otherwise(F.col("season")))
    return grouped.select(level.alias("level"), value.alias("value"),
                          "appearances", "goals", "wins")


DIMENSION_TOTALS_SQL = f"""
WITH t AS ({TEAM_VIEW_SQL})
SELECT 'div' AS level, div AS value, CAST(count(*) AS BIGINT) AS appearances,
       CAST(sum(coalesce(goals_for, 0)) AS BIGINT) AS goals, CAST(sum(win) AS BIGINT) AS wins FROM t GROUP BY div
UNION ALL
SELECT 'team', team, CAST(count(*) AS BIGINT), CAST(sum(coalesce(goals_for, 0)) AS BIGINT),
       CAST(sum(win) AS BIGINT) FROM t GROUP BY team
UNION ALL
SELECT 'season', season, CAST(count(*) AS BIGINT), CAST(sum(coalesce(goals_for, 0)) AS BIGINT),
       CAST(sum(win) AS BIGINT) FROM t GROUP BY season
"""


def league_standings(stored: DataFrame, win_points: int = 3, draw_points: int = 1) -> DataFrame:
    """League table per league season: points, goal difference and shared-rank position."""
    totals = _team_totals(team_view(stored), ["div", "season", "team"])
    table = totals.select(
        "div", "season", "team", "played", "wins", "draws", "losses", "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        (F.col("wins") * win_points + F.col("draws") * draw_points).cast("bigint").alias("points"))
    w = Window.partitionBy("div", "season").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc())
    return table.select("div", "season", "team", F.rank().over(w).cast("int").alias("position"),
                        "played", "wins", "draws", "losses", "goals_for", "goals_against",
                        "goal_diff", "points")


LEAGUE_STANDINGS_SQL = f"""
WITH t AS ({TEAM_VIEW_SQL}),
s AS (SELECT div, season, team, CAST(count(*) AS BIGINT) AS played, CAST(sum(win) AS BIGINT) AS wins,
             CAST(sum(draw) AS BIGINT) AS draws, CAST(sum(loss) AS BIGINT) AS losses,
             CAST(sum(coalesce(goals_for, 0)) AS BIGINT) AS goals_for,
             CAST(sum(coalesce(goals_against, 0)) AS BIGINT) AS goals_against
      FROM t GROUP BY div, season, team)
SELECT div, season, team,
       CAST(rank() OVER (PARTITION BY div, season ORDER BY wins * 3 + draws DESC,
                         goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS position,
       played, wins, draws, losses, goals_for, goals_against, goals_for - goals_against AS goal_diff,
       wins * 3 + draws AS points
FROM s
"""


def season_trends(stored: DataFrame) -> DataFrame:
    """Season metrics with the change in mean goals and home-win share from the
    league's previous season (by season text)."""
    goals = total_goals("fthg", "ftag")
    seasons = (stored.groupBy("season", "div")
               .agg(F.count(F.lit(1)).alias("total_matches"),
                    F.avg(goals).alias("avg_goals"),
                    F.count_if(F.col("ftr") == "H").alias("home_wins")))
    share = safe_divide(F.col("home_wins"), F.col("total_matches"))
    w = Window.partitionBy("div").orderBy("season")
    with_share = seasons.withColumn("home_win_share", share)
    return with_share.select(
        "season", "div", "total_matches", "avg_goals", "home_win_share",
        (F.col("avg_goals") - F.lag("avg_goals").over(w)).alias("goals_change"),
        (F.col("home_win_share") - F.lag("home_win_share").over(w)).alias("home_win_share_change"))


SEASON_TRENDS_SQL = """
WITH s AS (SELECT season, div, CAST(count(*) AS BIGINT) AS total_matches, avg(fthg + ftag) AS avg_goals,
                  count(*) FILTER (WHERE ftr = 'H') / count(*) AS home_win_share
           FROM stored_matches GROUP BY season, div)
SELECT season, div, total_matches, avg_goals, home_win_share,
       avg_goals - lag(avg_goals) OVER (PARTITION BY div ORDER BY season) AS goals_change,
       home_win_share - lag(home_win_share) OVER (PARTITION BY div ORDER BY season) AS home_win_share_change
FROM s
"""


def league_performance(stored: DataFrame, grain: str = "month") -> DataFrame:
    """Matches, mean goals and result shares per league and month (or year)."""
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    n = F.count(F.lit(1))
    return (stored.groupBy("div", F.trunc("date", grain).alias("period"))
            .agg(n.alias("matches"),
                 F.avg(total_goals("fthg", "ftag")).alias("avg_goals"),
                 (F.count_if(F.col("ftr") == "H") / n).alias("home_win_share"),
                 (F.count_if(F.col("ftr") == "D") / n).alias("draw_share"),
                 (F.count_if(F.col("ftr") == "A") / n).alias("away_win_share")))


LEAGUE_PERFORMANCE_SQL = """
SELECT div, CAST(date_trunc('month', date) AS DATE) AS period, CAST(count(*) AS BIGINT) AS matches,
       avg(fthg + ftag) AS avg_goals, count(*) FILTER (WHERE ftr = 'H') / count(*) AS home_win_share,
       count(*) FILTER (WHERE ftr = 'D') / count(*) AS draw_share, count(*) FILTER (WHERE ftr = 'A') / count(*) AS away_win_share
FROM stored_matches GROUP BY 1, 2
"""


def match_results_by_day(stored: DataFrame) -> DataFrame:
    """Matches, home wins, draws and away wins per match day."""
    return (stored.groupBy("date")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("ftr") == "H").alias("home_wins"),
                 F.count_if(F.col("ftr") == "D").alias("draws"),
                 F.count_if(F.col("ftr") == "A").alias("away_wins"))
            .orderBy("date"))


MATCH_RESULTS_BY_DAY_SQL = """
SELECT date, CAST(count(*) AS BIGINT) AS matches, CAST(count(*) FILTER (WHERE ftr = 'H') AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE ftr = 'D') AS BIGINT) AS draws, CAST(count(*) FILTER (WHERE ftr = 'A') AS BIGINT) AS away_wins
FROM stored_matches GROUP BY date
"""


def _top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    # The window runs over at most n rows left by the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def home_team_avg_goals(stored: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` home teams with the most home matches, with their mean home goals."""
    teams = (stored.where(F.col("hometeam").isNotNull()).groupBy("hometeam")
             .agg(F.count(F.lit(1)).alias("matches"), F.avg("fthg").alias("avg_home_goals")))
    ranked = _top_n(teams, [F.col("matches").desc(), F.col("hometeam").asc()], size)
    return ranked.select("rank", "hometeam", "matches", "avg_home_goals")


HOME_TEAM_AVG_GOALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY matches DESC, hometeam) AS INTEGER) AS rank, hometeam, matches, avg_home_goals
FROM (SELECT hometeam, CAST(count(*) AS BIGINT) AS matches, avg(fthg) AS avg_home_goals
      FROM stored_matches WHERE hometeam IS NOT NULL GROUP BY hometeam)
QUALIFY rank <= 10
"""


def top_teams(stored: DataFrame, by: str = "wins", n: int = 10) -> DataFrame:
    """The ``n`` teams with the highest all-time wins, goals or points."""
    measures = {
        "wins": F.sum("win"),
        "goals": F.sum(_z("goals_for")),
        "points": F.sum(F.col("win") * 3 + F.col("draw")),
    }
    if by not in measures:
        raise ValueError("by must be one of wins, goals, points")
    teams = team_view(stored, keep=()).groupBy("team").agg(
        F.count(F.lit(1)).alias("played"), measures[by].cast("bigint").alias("value"))
    ranked = _top_n(teams, [F.col("value").desc(), F.col("team").asc_nulls_last()], n)
    return ranked.select("rank", "team", "played", "value")


TOP_TEAMS_SQL = f"""
WITH t AS ({TEAM_VIEW_SQL})
SELECT CAST(row_number() OVER (ORDER BY value DESC, team NULLS LAST) AS INTEGER) AS rank, team, played, value
FROM (SELECT team, CAST(count(*) AS BIGINT) AS played, CAST(sum(win) AS BIGINT) AS value FROM t GROUP BY team)
QUALIFY rank <= 10
"""


def team_comparison(stored: DataFrame, teams: Sequence[str]) -> DataFrame:
    """Win share and per-match means of the named teams, split by venue (NULLs skipped)."""
    view = team_view(stored, keep=()).where(F.col("team").isin(list(teams)))
    return (view.groupBy("team", "venue")
            .agg(F.count(F.lit(1)).alias("played"),
                 (F.sum("win") / F.count(F.lit(1))).alias("win_share"),
                 F.avg("goals_for").alias("avg_goals_for"),
                 F.avg("goals_against").alias("avg_goals_against"),
                 F.avg("shots").alias("avg_shots"),
                 F.avg("fouls").alias("avg_fouls")))


def shot_accuracy(stored: DataFrame) -> DataFrame:
    """Per match and side: shots, on target, goals, accuracy and conversion."""
    def side(name: str, team: str, shots: str, on_target: str, goals: str) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(team).alias("team"),
                        F.col(f"`{shots}`").alias("shots"), F.col(on_target).alias("on_target"),
                        F.col(goals).alias("goals"))
    sides = stored.select(
        "season", "div", "date", "match_id",
        F.inline(F.array(side("home", "hometeam", "hs", "hst", "fthg"),
                         side("away", "awayteam", "as", "ast", "ftag"))))
    return sides.select(
        "*",
        safe_divide(F.col("on_target"), F.col("shots")).alias("accuracy"),
        safe_divide(F.col("goals"), F.col("on_target")).alias("conversion"))


SHOT_ACCURACY_SQL = """
WITH s AS (
  SELECT season, div, date, match_id, 'home' AS side, hometeam AS team, hs AS shots, hst AS on_target, fthg AS goals
  FROM stored_matches
  UNION ALL
  SELECT season, div, date, match_id, 'away', awayteam, "as", ast, ftag FROM stored_matches)
SELECT *, CASE WHEN shots <> 0 THEN CAST(on_target AS DOUBLE) / shots END AS accuracy,
          CASE WHEN on_target <> 0 THEN CAST(goals AS DOUBLE) / on_target END AS conversion
FROM s
"""


def foul_ratio(stored: DataFrame) -> DataFrame:
    """Per match, the home side's share of all fouls (NULL when unknown or both 0)."""
    return stored.select("season", "div", "date", "match_id", "hf", "af",
                         safe_divide(F.col("hf"), F.col("hf") + F.col("af")).alias("home_foul_share"))


FOUL_RATIO_SQL = """
SELECT season, div, date, match_id, hf, af,
       CASE WHEN hf + af <> 0 THEN CAST(hf AS DOUBLE) / (hf + af) END AS home_foul_share
FROM stored_matches
"""


def _priced_results(stored: DataFrame) -> DataFrame:
    rows = _valid_prices(stored).where(F.col("ftr").isin("H", "D", "A"))
    return rows.select("ftr", *[F.col(c).cast("double").alias(c) for c in ("psh", "psd", "psa")])


def _overround() -> Column:
    return F.lit(1.0) / F.col("psh") + F.lit(1.0) / F.col("psd") + F.lit(1.0) / F.col("psa")


def odds_vs_results(stored: DataFrame) -> DataFrame:
    """Per favoured outcome (lowest price; ties prefer H, then D, then A): matches,
    hits, hit rate and mean normalised implied probability of the favourite."""
    rows = _priced_results(stored)
    fav = (F.when((F.col("psh") <= F.col("psd")) & (F.col("psh") <= F.col("psa")), F.lit("H"))
           .when(F.col("psd") <= F.col("psa"), F.lit("D")).otherwise(F.lit("A")))
    price = F.when(fav == "H", F.col("psh")).when(fav == "D", F.col("psd")).otherwise(F.col("psa"))
    tagged = rows.select(fav.alias("favourite"), "ftr",
                         ((F.lit(1.0) / price) / _overround()).alias("implied"))
    return (tagged.groupBy("favourite")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("ftr") == F.col("favourite")).alias("hits"),
                 F.avg("implied").alias("mean_implied_prob"))
            .select("favourite", "matches", "hits",
                    (F.col("hits") / F.col("matches")).alias("hit_rate"), "mean_implied_prob"))


ODDS_VS_RESULTS_SQL = """
WITH r AS (SELECT ftr, CAST(psh AS DOUBLE) AS psh, CAST(psd AS DOUBLE) AS psd, CAST(psa AS DOUBLE) AS psa
           FROM stored_matches
           WHERE psh > 0 AND psd > 0 AND psa > 0 AND NOT isnan(psh) AND NOT isnan(psd) AND NOT isnan(psa)
             AND ftr IN ('H', 'D', 'A')),
f AS (SELECT ftr, psh, psd, psa,
             CASE WHEN psh <= psd AND psh <= psa THEN 'H' WHEN psd <= psa THEN 'D' ELSE 'A' END AS fav FROM r)
SELECT fav AS favourite, CAST(count(*) AS BIGINT) AS matches, CAST(count(*) FILTER (WHERE ftr = fav) AS BIGINT) AS hits,
       count(*) FILTER (WHERE ftr = fav) / count(*) AS hit_rate,
       avg((1.0 / CASE fav WHEN 'H' THEN psh WHEN 'D' THEN psd ELSE psa END) / (1.0 / psh + 1.0 / psd + 1.0 / psa))
         AS mean_implied_prob
FROM f GROUP BY fav
"""


def odds_calibration(stored: DataFrame) -> DataFrame:
    """Implied probability against observed frequency, per outcome and 0.1-wide band."""
    rows = _priced_results(stored)
    outcomes = rows.select(
        "ftr", _overround().alias("_over"),
        F.inline(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(p).alias("price"))
                           for o, p in (("H", "psh"), ("D", "psd"), ("A", "psa"))])))
    implied = (F.lit(1.0) / F.col("price")) / F.col("_over")
    banded = outcomes.select(
        "outcome", "ftr", implied.alias("implied"),
        (F.least(F.floor(implied * 10), F.lit(9)) / 10).cast("double").alias("band"))
    return (banded.groupBy("outcome", "band")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.avg("implied").alias("mean_implied"),
                 (F.count_if(F.col("ftr") == F.col("outcome")) / F.count(F.lit(1))).alias("observed_rate")))


ODDS_CALIBRATION_SQL = """
WITH r AS (SELECT ftr, CAST(psh AS DOUBLE) AS psh, CAST(psd AS DOUBLE) AS psd, CAST(psa AS DOUBLE) AS psa
           FROM stored_matches
           WHERE psh > 0 AND psd > 0 AND psa > 0 AND NOT isnan(psh) AND NOT isnan(psd) AND NOT isnan(psa)
             AND ftr IN ('H', 'D', 'A')),
o AS (SELECT ftr, 'H' AS outcome, (1.0 / psh) / (1.0 / psh + 1.0 / psd + 1.0 / psa) AS implied FROM r
      UNION ALL SELECT ftr, 'D', (1.0 / psd) / (1.0 / psh + 1.0 / psd + 1.0 / psa) FROM r
      UNION ALL SELECT ftr, 'A', (1.0 / psa) / (1.0 / psh + 1.0 / psd + 1.0 / psa) FROM r)
SELECT outcome, CAST(least(floor(implied * 10), 9) / 10 AS DOUBLE) AS band, CAST(count(*) AS BIGINT) AS matches,
       avg(implied) AS mean_implied, count(*) FILTER (WHERE ftr = outcome) / count(*) AS observed_rate
FROM o GROUP BY 1, 2
"""


def head_to_head(stored: DataFrame) -> DataFrame:
    """Per unordered pair of teams (``team_a`` sorts first): matches, wins of each
    side, draws and goals scored by each (NULL goals as 0).

    One aggregate keyed by the pair; every match counts once, so nothing is
    paired up inside a group.
    """
    h, a = F.col("hometeam"), F.col("awayteam")
    a_is_home = h <= a
    rows = stored.where(h.isNotNull() & a.isNotNull()).select(
        F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
        F.when(a_is_home, F.col("ftr") == "H").otherwise(F.col("ftr") == "A").alias("a_won"),
        F.when(a_is_home, F.col("ftr") == "A").otherwise(F.col("ftr") == "H").alias("b_won"),
        (F.col("ftr") == "D").alias("drawn"),
        F.when(a_is_home, _z("fthg")).otherwise(_z("ftag")).alias("a_goals"),
        F.when(a_is_home, _z("ftag")).otherwise(_z("fthg")).alias("b_goals"))
    return (rows.groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if("a_won").alias("team_a_wins"),
                 F.count_if("b_won").alias("team_b_wins"),
                 F.count_if("drawn").alias("draws"),
                 F.sum("a_goals").cast("bigint").alias("team_a_goals"),
                 F.sum("b_goals").cast("bigint").alias("team_b_goals")))


HEAD_TO_HEAD_SQL = """
WITH r AS (
  SELECT least(hometeam, awayteam) AS team_a, greatest(hometeam, awayteam) AS team_b,
         hometeam <= awayteam AS a_home, ftr, coalesce(fthg, 0) AS hg, coalesce(ftag, 0) AS ag
  FROM stored_matches WHERE hometeam IS NOT NULL AND awayteam IS NOT NULL)
SELECT team_a, team_b, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE (a_home AND ftr = 'H') OR (NOT a_home AND ftr = 'A')) AS BIGINT) AS team_a_wins,
       CAST(count(*) FILTER (WHERE (a_home AND ftr = 'A') OR (NOT a_home AND ftr = 'H')) AS BIGINT) AS team_b_wins,
       CAST(count(*) FILTER (WHERE ftr = 'D') AS BIGINT) AS draws,
       CAST(sum(CASE WHEN a_home THEN hg ELSE ag END) AS BIGINT) AS team_a_goals,
       CAST(sum(CASE WHEN a_home THEN ag ELSE hg END) AS BIGINT) AS team_b_goals
FROM r GROUP BY team_a, team_b
"""


def team_form(stored: DataFrame, last: int = 5) -> DataFrame:
    """Each team's form after each of its matches: the results of its last
    ``last`` matches of the season (oldest first, ``W``/``D``/``L``, ``-`` for
    an unknown result), with their points and goals for and against.

    The frame spans ``last`` rows of one team's season, and a team plays at
    most once a day, so each window partition is bounded by the calendar.
    Rows without a team name (which could be arbitrarily many) have no form
    and are left out.
    """
    view = team_view(stored).where(F.col("team") != "")
    res = (F.when(F.col("win") == 1, F.lit("W")).when(F.col("draw") == 1, F.lit("D"))
           .when(F.col("loss") == 1, F.lit("L")).otherwise(F.lit("-")))
    w = (Window.partitionBy("team", "season").orderBy("date", "div", "match_id")
         .rowsBetween(-(last - 1), Window.currentRow))
    return view.select(
        "team", "season", "div", "date", "match_id",
        F.array_join(F.collect_list(res).over(w), "").alias("form"),
        F.sum(F.col("win") * 3 + F.col("draw")).over(w).cast("int").alias("points"),
        F.sum(_z("goals_for")).over(w).cast("int").alias("goals_for"),
        F.sum(_z("goals_against")).over(w).cast("int").alias("goals_against"))


TEAM_FORM_SQL = f"""
WITH t AS ({TEAM_VIEW_SQL}),
r AS (SELECT *, CASE WHEN win = 1 THEN 'W' WHEN draw = 1 THEN 'D' WHEN loss = 1 THEN 'L' ELSE '-' END AS res
      FROM t WHERE team <> '')
SELECT team, season, div, date, match_id,
       array_to_string(list(res) OVER w, '') AS form,
       CAST(sum(win * 3 + draw) OVER w AS INTEGER) AS points,
       CAST(sum(coalesce(goals_for, 0)) OVER w AS INTEGER) AS goals_for,
       CAST(sum(coalesce(goals_against, 0)) OVER w AS INTEGER) AS goals_against
FROM r
WINDOW w AS (PARTITION BY team, season ORDER BY date, div, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
