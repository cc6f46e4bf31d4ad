"""Names, messages and keys that only exact handling gets right."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators.browse import search_matches
from touchline.operators.matches import decode_messages
from touchline.operators.quality import csv_rejects, tag_messages
from touchline.schema import ENVELOPE_SCHEMA, STORED_COLUMNS, STORED_SCHEMA, WIRE_FIELDS
from touchline.sources.export import export_table, read_export
from touchline.sources.tables import write_table


def stored(spark, *rows: dict):
    day = {"season": "2024/2025", "div": "X", "date": dt.date(2024, 8, 17), "match_id": "m",
           "written_at": dt.datetime(2025, 1, 1)}
    return spark.createDataFrame(
        [tuple((day | row).get(c) for c in STORED_COLUMNS) for row in rows], STORED_SCHEMA)


@pytest.mark.parametrize(("text", "team"), [
    ("Weißbach", "Weißbach"), ("WEISSBACH", "Weißbach"), ("weißbach", "WEISSBACH"), ("WEIẞ", "Weißbach"),
    ("ΑΣ", "Αστηρ"), ("αστήρ", "ΑΣΤΉΡ"), ("ÉTOILE", "Étoile")])
def test_search_finds_a_name_in_any_case(spark, text, team):
    found = search_matches(stored(spark, {"hometeam": team, "awayteam": "B"}), text)
    assert [r["hometeam"] for r in found.collect()] == [team]


# Deliberately broken messages, made up for this test.
BROKEN = ['{"FTHG":1}{"b":2}', '{"FTHG":1} x}', "{'FTHG':1}", '{"FTHG":1', "[1]", "null", "", '"x"']


def test_only_a_whole_json_object_is_a_message(spark):
    good = ['{"FTHG":1}', ' {"FTHG":1.0, "x": {"y": [1, "}"]}} ']
    rows = [(b"k", v.encode(), "t", 0, i, dt.datetime(2025, 2, 1), 0) for i, v in enumerate(good + BROKEN)]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    goals = {r["offset"]: r["fthg"] for r in decode_messages(messages).collect()}
    assert goals == {i: 1 if i < len(good) else None for i in range(len(rows))}
    corrupt = {r["offset"] for r in tag_messages(messages).where(F.array_contains("failed", "corrupt")).collect()}
    assert corrupt == set(range(len(good), len(rows)))


def test_an_empty_season_is_not_null(spark, scratch):
    rows = spark.createDataFrame([("", 1), (None, 2), ("2024/2025", 3)], "season string, n int")
    back = write_table(rows, f"{scratch}/t", ("season",))
    assert back.columns == ["season", "n"]
    assert {(r["season"], r["n"]) for r in back.collect()} == {("", 1), (None, 2), ("2024/2025", 3)}


def test_text_with_backslashes_survives_csv(spark, scratch):
    names = ["\\N", "\\\\N", "\\", None, "", "a\\N", '"\\N"']
    df = stored(spark, *({"match_id": str(i), "hometeam": n} for i, n in enumerate(names)))
    export_table(df, f"{scratch}/csv", "csv")
    back = {r["match_id"]: r["hometeam"] for r in read_export(spark, f"{scratch}/csv", STORED_SCHEMA, "csv").collect()}
    assert back == {str(i): n for i, n in enumerate(names)}


def match(goals: int) -> str:
    return ('{"Season":"2024/2025","Div":"X","Date":"2024-08-17","HomeTeam":"A","AwayTeam":"B",'
            f'"FTHG":{goals},"FTAG":0,"FTR":"H"}}')


def test_rejected_csv_lines_name_their_faults(spark):
    line = dict.fromkeys(WIRE_FIELDS, "1") | {"Season": "s", "Date": "2024-08-17", "HomeTeam": "A", "AwayTeam": "B"}
    lines = [line, line | {"HomeTeam": " "}, line | {"Date": "2019-02-30"}, line | {"FTHG": "n/a", "Season": None},
             {"Season": "s", "Date": "2024-08-17", "HomeTeam": "A", "AwayTeam": "B"}]
    raw = spark.createDataFrame([(i, *map(x.get, WIRE_FIELDS)) for i, x in enumerate(lines)],
                                "line_no int, " + ", ".join(f"`{f}` string" for f in WIRE_FIELDS))
    rejects = csv_rejects(raw)
    assert {r["line_no"]: r["reasons"] for r in rejects.collect()} == {
        1: ["blank_team"], 2: ["bad_date"], 3: ["bad_number", "no_season"], 4: ["short_line"]}
