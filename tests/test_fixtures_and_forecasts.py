"""Team ratings, forecasts, the raw shop event table and the chain from files to charts."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import  rows_of
from touchline.plans import league as league_jobs
from touchline.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ratings_minimise_the_squared_error(spark, data_root, folder):
    tables, weight = f"{data_root}/{folder}", 2.0
    leagues = defaultdict(list)
    for m in read_table(spark, tables, "stored_matches").where("fthg + ftag IS NOT NULL").collect():
        if m["hometeam"] is not None and m["awayteam"] is not None and m["hometeam"] != m["awayteam"]:
            leagues[m["season"], m["div"]].append(m)
    expected = []
    for (season, div), matches in leagues.items():
        teams = sorted({m[side] for m in matches for side in ("hometeam", "awayteam")})
        # The penalty as one more row per team, for an ordinary least-squares solver.
        rows = [[1.0] + [(t == m["hometeam"]) - (t == m["awayteam"]) for t in teams] for m in matches]
        rows += [[0.0] + [math.sqrt(weight) * (t == u) for t in teams] for u in teams]
        goals = [m["fthg"] - m["ftag"] for m in matches] + [0] * len(teams)
        found = np.linalg.lstsq(np.array(rows, float), np.array(goals, float), rcond=None)[0]
        for t, r in zip(teams, found[1:], strict=True):
            played = sum(t in (m["hometeam"], m["awayteam"]) for m in matches)
            expected.append((season, div, t, played, round(float(r), 5), round(float(found[0]), 5)))
    actual = [(*r[:4], round(r[4], 5), round(r[5], 5)) for r in rows_of(league_jobs.team_ratings(spark, tables, weight))]
    assert len(actual) == len(expected) > 0
    for a, e in zip(sorted(actual), sorted(expected), strict=True):
        assert a[:4] == e[:4] and a[4:] == pytest.approx(e[4:], abs=1e-4)


def test_forecasts_beat_the_shares_of_past_results(spark, data_root):
    tables, day = f"{data_root}/sf0.1", "2023-08-01"
    stored = read_table(spark, tables, "stored_matches")
    found = league_jobs.forecast_matches(spark, tables, day).join(stored, ["season", "div", "date", "match_id"])
    past = stored.where((F.col("date") < day) & F.col("ftr").isin("H", "D", "A"))
    share = {r["ftr"]: r["count"] / past.count() for r in past.groupBy("ftr").count().collect()}
    rows = [r for r in found.collect() if r["ftr"] in share]
    given = [{"H": r["p_home"], "D": r["p_draw"], "A": r["p_away"]} for r in rows]
    assert all(abs(sum(p.values()) - 1) < 1e-6 for p in given) and len(rows) >= 1000
    loss = np.mean([-math.log(p[r["ftr"]]) for p, r in zip(given, rows, strict=True)])
    assert loss <= np.mean([-math.log(share[r["ftr"]]) for r in rows]) - 0.05


def test_forecasts_exist_without_earlier_matches(spark, data_root):
    found = league_jobs.forecast_matches(spark, f"{data_root}/sf0.001", "1900-01-01")
    rows = found.collect()
    assert len(rows) == read_table(spark, f"{data_root}/sf0.001", "stored_matches").count()
    assert all(r["p_home"] == pytest.approx(1 / 3, abs=1e-3) for r in rows)
