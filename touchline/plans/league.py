"""League, team and betting jobs over the keyed match table of a table folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import browse, fixtures, forecast, league
from touchline.session import work_dir
from touchline.sources.tables import MATCH_DOCUMENTS, STORED_MATCHES, read_table, write_table


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_MATCHES)


def season_metrics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the season summary table (keyed by season and league) and return it."""
    path = target or work_dir(spark, "season-metrics")
    return write_table(league.season_metrics(_stored(spark, tables_dir)), path)


def odds_metrics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the daily odds table (keyed by season, league and date, one folder
    per season) and return it."""
    path = target or work_dir(spark, "odds-metrics")
    return write_table(league.odds_metrics(_stored(spark, tables_dir)), path, ("season",))


def team_metrics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the team time series (keyed by team and date, one folder per
    season) and return it."""
    path = target or work_dir(spark, "team-metrics")
    return write_table(league.team_metrics(_stored(spark, tables_dir)), path, ("season",))


def team_stats_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team totals per league and season."""
    return league.team_stats_by_league(_stored(spark, tables_dir))


def dimension_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances, goals and wins by league, team and season."""
    return league.dimension_totals(_stored(spark, tables_dir))


def league_standings(spark: SparkSession, tables_dir: str, win_points: int = 3,
                     draw_points: int = 1) -> DataFrame:
    """League tables with positions."""
    return league.league_standings(_stored(spark, tables_dir), win_points, draw_points)


def season_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season metrics with season-on-season changes."""
    return league.season_trends(_stored(spark, tables_dir))


def league_performance(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """League performance per month or year."""
    return league.league_performance(_stored(spark, tables_dir), grain)


def league_recent_matches(spark: SparkSession, tables_dir: str, div: str | None = None,
                          n: int = 100) -> DataFrame:
    """The newest n matches of one league.

    Without ``div``, the league of the newest stored match is used, found by
    a distributed top-1 over the table.
    """
    stored = _stored(spark, tables_dir)
    if div is None:
        newest = (stored.select("div").orderBy(F.col("date").desc_nulls_last(),
                                               F.col("div").asc_nulls_last()).limit(1).first())
        div = newest["div"] if newest else ""
    return browse.league_recent_matches(stored, div, n)


def match_results_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results per match day."""
    return league.match_results_by_day(_stored(spark, tables_dir))


def home_team_avg_goals(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Home teams with the most home matches and their mean home goals."""
    return league.home_team_avg_goals(_stored(spark, tables_dir), size)


def top_teams(spark: SparkSession, tables_dir: str, by: str = "wins", n: int = 10) -> DataFrame:
    """The top n teams by an all-time total."""
    return league.top_teams(_stored(spark, tables_dir), by, n)


def team_comparison(spark: SparkSession, tables_dir: str,
                    teams: Sequence[str] | None = None) -> DataFrame:
    """Home and away comparison of named teams.

    Without ``teams``, the two home teams with the most home matches are
    compared, found by a distributed top-2 over the table.
    """
    stored = _stored(spark, tables_dir)
    if teams is None:
        top = league.home_team_avg_goals(stored, 2).select("hometeam").collect()
        teams = [r["hometeam"] for r in top]
    return league.team_comparison(stored, teams)


def shot_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot accuracy and conversion per match and side."""
    return league.shot_accuracy(_stored(spark, tables_dir))


def foul_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home share of fouls per match."""
    return league.foul_ratio(_stored(spark, tables_dir))


def odds_vs_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the bookmaker's favourite wins."""
    return league.odds_vs_results(_stored(spark, tables_dir))


def odds_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implied probability against observed frequency."""
    return league.odds_calibration(_stored(spark, tables_dir))


def search_matches(spark: SparkSession, tables_dir: str, text: str = "", start: Any = None,
                   end: Any = None, equals: Mapping[str, Any] | None = None) -> DataFrame:
    """Stored matches by team-name text, date range and exact field filters."""
    return browse.search_matches(_stored(spark, tables_dir), text, start, end, equals)


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every pair of teams against each other."""
    return league.head_to_head(_stored(spark, tables_dir))


def team_form(spark: SparkSession, tables_dir: str, last: int = 5) -> DataFrame:
    """Each team's rolling form over its last matches of the season."""
    return league.team_form(_stored(spark, tables_dir), last)


def missing_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixtures that the keyed table lacks, to find matches lost on the way."""
    return fixtures.missing_fixtures(_stored(spark, tables_dir), read_table(spark, tables_dir, MATCH_DOCUMENTS))


def team_ratings(spark: SparkSession, tables_dir: str, weight: float = 1.0) -> DataFrame:
    """Team ratings adjusted for the strength of opponents and for home advantage."""
    return fixtures.team_ratings(_stored(spark, tables_dir), weight)


def forecast_matches(spark: SparkSession, tables_dir: str, from_date: str = "2024-08-01") -> DataFrame:
    """Result probabilities of the matches from ``from_date`` on."""
    return forecast.forecast_matches(_stored(spark, tables_dir), from_date)


def forecast_standings(spark: SparkSession, tables_dir: str, from_date: str = "2025-01-01") -> DataFrame:
    """Expected final points and title chances of every team in the running season."""
    return forecast.forecast_standings(_stored(spark, tables_dir), from_date)
