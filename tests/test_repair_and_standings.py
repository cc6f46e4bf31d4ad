"""Recovered seasons, repaired leagues, forecast tables, related products and automated accounts, by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from tests.frames import rows_of
from touchline.operators import  repair
from touchline.plans import upkeep
from touchline.sources.tables import read_table, write_table

STORED = ("season string, div string, date date, match_id string, hometeam string, awayteam string, ftr string, "
          "psh float, psd float, psa float, written_at timestamp")


def match(day, home, away, ftr=None, prices=(None, None, None), div="E0", ident=None, written=1):
    return ("2024/2025", div, dt.date.fromisoformat(day), ident or f"{home}{away}", home, away, ftr, *prices,
            dt.datetime(2025, 1, written))


def test_misfiled_matches_move_and_meet(spark):
    own = [match(f"2024-09-0{i}", h, a, "H") for i, (h, a) in enumerate([("a", "b"), ("b", "c"), ("c", "a")], 1)]
    same = [match("2024-10-01", "b", "a", "D", ident="x", written=2), match("2024-10-01", "b", "a", "A", div="E1", ident="x", written=3)]
    older = [match("2024-11-01", "a", "c", "D", ident="y", written=2), match("2024-11-01", "a", "c", "A", div="E1", ident="y", written=2)]
    stray = [match("2024-12-01", "a", "z", "H", div="E1")]  # the teams have different leagues or none
    rows = spark.createDataFrame(own + same + older + stray, STORED)
    found = {(r["match_id"], r["div"], r["ftr"]) for r in repair.repair_misfiled(rows).collect()}
    assert found == {(m[3], "E0", "H") for m in own} | {("x", "E0", "A"), ("y", "E0", "D"), ("az", "E1", "H")}
    tidy = spark.createDataFrame([*own, own[0]], STORED)
    assert sorted(rows_of(repair.repair_misfiled(tidy))) == sorted(rows_of(tidy))


def test_old_matches_are_recovered_once(spark, scratch, sf0001):
    raw = read_table(spark, sf0001, "match_csv_rows")
    fields = {name: None for name in raw.columns} | {"HomeTeam": " a ", "AwayTeam": "b", "Div": "E0", "PSH": "2.1"}
    lines = [{"Date": "14/08/93"}, {"Date": "2004-06-30", "Season": ""}, {"Date": "2004-07-01"},
             {"Date": "01/02/69", "Season": "old"}, {"Date": "30/02/93"}, {"Date": "2004-07-01", "Season": "usual"},
             {"Date": "14/08/93", "PSH": "3.5"}, {"Date": "14/08/93", "Div": ""}]
    rows = [fields | {"source_file": "f", "line_no": i} | line for i, line in enumerate(lines, 2)]
    write_table(spark.createDataFrame(rows, raw.schema), f"{scratch}/match_csv_rows.parquet")
    write_table(read_table(spark, sf0001, "stored_matches"), f"{scratch}/stored_matches.parquet")
    found = upkeep.recover_old_seasons(spark, scratch, f"{scratch}/table").collect()
    assert sorted((r["season"], str(r["date"]), r["hometeam"], round(r["psh"], 3)) for r in found) == [
        ("1993/1994", "1993-08-14", "a", 3.5), ("2003/2004", "2004-06-30", "a", 2.1),
        ("2004/2005", "2004-07-01", "a", 2.1), ("old", "2069-02-01", "a", 2.1)]
    assert upkeep.recover_old_seasons(spark, scratch, f"{scratch}/table").count() == 0
