"""Views, paging and the two stores checked against plain-Python versions,
laws and the batch jobs they must agree with."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pandas as pd
import pytest

from tests.frames import assert_same_rows, rows_of
from tests.test_brute_force import  _none
from touchline.operators.maintenance import expire_rows
from touchline.plans import dashboard, league
from touchline.plans.upkeep import compact_keyed_table


def test_pages_partition_the_view(spark, odd):
    view = dashboard.latest_matches(spark, odd, n=250).select("rank", "doc_id")
    pages = None
    for p in range(1, 6):
        page = dashboard.paginate_matches(spark, odd, n=250, size=50, page=p)
        assert page.count() == 50
        pages = page if pages is None else pages.unionByName(page)
    assert_same_rows(rows_of(pages.select("rank", "doc_id")), rows_of(view))
    assert dashboard.paginate_matches(spark, odd, n=250, size=50, page=6).count() == 0
    assert dashboard.paginate_matches(spark, odd, n=120, size=100, page=2).count() == 20


def test_page_summary_bounds(spark, odd):
    row = dashboard.page_summary(spark, odd, n=250, size=100, page=3).first()
    assert (row["fetched"], row["capped"], row["pages"], row["first_row"], row["last_row"]) == \
        (250, True, 3, 201, 250)
    past = dashboard.page_summary(spark, odd, n=250, size=100, page=4).first()
    assert past["first_row"] is None and past["last_row"] is None


@pytest.fixture(scope="module")
def stored_pd(odd):
    return pd.read_parquet(f"{odd}/stored_matches.parquet")


def test_league_recent_matches(spark, odd, stored_pd):
    div = stored_pd["div"].mode()[0]
    rows = stored_pd[stored_pd["div"] == div].sort_values(["date", "match_id", "season"],
                                                          ascending=[False, True, True])
    expected = [(i + 1, r["season"], r["date"], r["match_id"]) for i, (_, r) in
                enumerate(rows.head(100).iterrows())]
    got = league.league_recent_matches(spark, odd, div=div).select("rank", "season", "date", "match_id")
    assert_same_rows(rows_of(got), expected)


def test_team_comparison(spark, odd, stored_pd):
    teams = list(stored_pd["hometeam"].dropna().value_counts().index[:2])
    acc = defaultdict(lambda: defaultdict(list))
    for _, r in stored_pd.iterrows():
        r = {k: _none(v) for k, v in r.items()}
        for venue, team, gf, ga, shots, fouls, win in [
                ("home", r["hometeam"], r["fthg"], r["ftag"], r["hs"], r["hf"], r["ftr"] == "H"),
                ("away", r["awayteam"], r["ftag"], r["fthg"], r["as"], r["af"], r["ftr"] == "A")]:
            if team in teams:
                a = acc[(team, venue)]
                for k, v in [("gf", gf), ("ga", ga), ("shots", shots), ("fouls", fouls)]:
                    a[k].append(v)
                a["win"].append(1 if win else 0)

    def mean(xs):
        known = [x for x in xs if x is not None]
        return sum(known) / len(known) if known else None

    expected = [(t, v, len(a["win"]), sum(a["win"]) / len(a["win"]), mean(a["gf"]), mean(a["ga"]),
                 mean(a["shots"]), mean(a["fouls"])) for (t, v), a in acc.items()]
    assert_same_rows(rows_of(league.team_comparison(spark, odd, teams)), expected)


def _uuid(parts):
    h = hashlib.md5("-".join(p for p in parts if p is not None).encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
