"""A four-match league small enough to check every number by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.operators import league
from touchline.schema import STORED_COLUMNS, STORED_SCHEMA

# Season 2019/2020, league X: (date, home, away, fthg, ftag, ftr, hy, hf, af, psh, psd, psa).
MATCHES = [
    ("2019-08-10", "Alpha", "Beta", 2, 0, "H", 1, 10, 12, 1.5, 4.0, 6.0),
    ("2019-08-10", "Gamma", "Delta", 1, 1, "D", 1, 14, 8, 2.5, 3.0, 3.0),
    ("2019-08-17", "Beta", "Gamma", 0, 3, "A", 0, 6, 9, None, 3.5, 2.0),
    ("2019-08-17", "Delta", "Alpha", None, None, "", None, None, None, 3.0, 0.0, 2.5),
]


@pytest.fixture(scope="module")
def stored(spark):
    rows = []
    for i, (d, h, a, gh, ga, r, hy, hf, af, ph, pd_, pa) in enumerate(MATCHES):
        row = dict.fromkeys(STORED_COLUMNS)
        row.update(season="2019/2020", div="X", date=dt.date.fromisoformat(d), match_id=f"id{i}",
                   hometeam=h, awayteam=a, fthg=gh, ftag=ga, ftr=r, hy=hy, hf=hf, af=af,
                   psh=ph, psd=pd_, psa=pa, written_at=dt.datetime(2024, 1, 1))
        rows.append(tuple(row[c] for c in STORED_COLUMNS))
    return spark.createDataFrame(rows, STORED_SCHEMA)


@pytest.fixture(scope="module")
def docs(stored):
    return stored.withColumn("date", stored["date"].cast("string"))


def test_season_metrics(stored):
    r = league.season_metrics(stored).first()
    assert (r["total_matches"], r["total_goals"], r["home_wins"], r["away_wins"], r["draws"]) == (4, 7, 1, 1, 1)
    assert r["avg_goals"] == pytest.approx(7 / 3, rel=1e-6)


def test_team_metrics_running_totals(stored):
    rows = {(r["team"], r["date"]): r for r in league.team_metrics(stored).collect()}
    g = rows[("Gamma", dt.date(2019, 8, 17))]
    assert (g["total_goals_for"], g["total_goals_against"], g["wins"], g["draws"], g["losses"]) == (4, 1, 1, 1, 0)


def test_league_standings(stored):
    got = {r["team"]: (r["points"], r["position"]) for r in league.league_standings(stored).collect()}
    assert got == {"Gamma": (4, 1), "Alpha": (3, 2), "Delta": (1, 3), "Beta": (0, 4)}


def test_wins_equal_losses_and_goals_balance(stored):
    """Property of any league season: wins = losses and goals for = goals against."""
    t = league.team_stats_by_league(stored).groupBy("div", "season").sum().first()
    assert t["sum(wins)"] == t["sum(losses)"]
    assert t["sum(goals_for)"] == t["sum(goals_against)"]


def test_shared_positions_skip(spark):
    rows = []
    for i, (h, a) in enumerate([("A", "B"), ("C", "D")]):
        row = dict.fromkeys(STORED_COLUMNS)
        row.update(season="s", div="X", date=dt.date(2020, 1, 1), match_id=f"m{i}", hometeam=h,
                   awayteam=a, fthg=1, ftag=0, ftr="H", written_at=dt.datetime(2024, 1, 1))
        rows.append(tuple(row[c] for c in STORED_COLUMNS))
    table = league.league_standings(spark.createDataFrame(rows, STORED_SCHEMA))
    assert sorted(r["position"] for r in table.collect()) == [1, 1, 3, 3]
