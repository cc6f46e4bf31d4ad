"""Cleaning, encoding, decoding and enrichment of match rows."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators.matches import (
    clean_match_rows,
    decode_messages,
    encode_messages,
    enrich,
    storage_rows,
)
from touchline.schema import MATCH_COLUMNS, WIRE_FIELDS


def _raw(spark, rows):
    """Text rows under wire names; missing fields are NULL."""
    full = [{f: r.get(f) for f in WIRE_FIELDS} for r in rows]
    schema = ", ".join(f"`{f}` string" for f in WIRE_FIELDS)
    return spark.createDataFrame([tuple(r[f] for f in WIRE_FIELDS) for r in full], schema)


def test_clean_strips_types_and_drops_blank_teams(spark):
    raw = _raw(spark, [
        {"Season": " 2019/2020 ", "Date": "2019-08-10", "HomeTeam": "  Alpha\t", "AwayTeam": "Beta",
         "FTHG": "2.0", "FTAG": " 1 ", "HS": "n/a", "PSH": "inf", "PSD": "3.5", "FTR": "h"},
        {"HomeTeam": "   ", "AwayTeam": "Beta"},
        {"HomeTeam": "Gamma", "AwayTeam": None},
        # A line that ends after the away team: every later field is absent.
        {"Season": "2019/2020", "Date": "2019-08-11", "HomeTeam": "Delta", "AwayTeam": "Alpha"},
    ])
    rows = clean_match_rows(raw).collect()
    assert len(rows) == 2
    first, short = rows
    assert (first["season"], first["hometeam"], first["fthg"], first["ftag"]) == ("2019/2020", "Alpha", 2, 1)
    assert first["hs"] is None and first["psh"] is None and first["psd"] == 3.5
    assert first["ftr"] == "h" and first["div"] == ""
    assert short["ftr"] == "" and short["htr"] == "" and short["fthg"] is None


def test_csv_name_with_comma_and_quotes_survives_json(spark):
    raw = _raw(spark, [{"Date": "2019-08-10", "HomeTeam": 'Alpha, "the" Club',
                        "AwayTeam": "Bêta", "FTHG": "1", "FTAG": "0"}])
    msg = encode_messages(clean_match_rows(raw)).first()
    value = json.loads(msg["value"])
    assert value["HomeTeam"] == 'Alpha, "the" Club' and value["AwayTeam"] == "Bêta"
    assert msg["key"] == '2019-08-10_Alpha, "the" Club_Bêta'


def test_encode_omits_null_numbers_and_keeps_empty_text(spark):
    raw = _raw(spark, [{"HomeTeam": "Alpha", "AwayTeam": "Beta", "HTR": "", "HS": None, "FTHG": "2"}])
    msg = encode_messages(clean_match_rows(raw)).first()
    value = json.loads(msg["value"])
    assert value["HTR"] == "" and "HS" not in value and value["FTHG"] == 2
    assert msg["key"] == "_Alpha_Beta"


def test_decode_accepts_float_goals_and_keeps_malformed(spark):
    msgs = spark.createDataFrame([
        (0, 1, '{"FTHG": 2.0, "FTAG": 2, "HomeTeam": "A", "hometeam": "ignored", "PSH": 1.5}'),
        (0, 2, '{oops'),
        (0, 3, '{"FTHG": 1} trailing junk'),
        (0, 4, '{"FTHG": 1e400, "FTAG": "3", "PSH": "nan"}'),
        (0, 5, '[1, 2]'),
    ], "partition int, offset long, value string").withColumn("value", F.col("value").cast("binary"))
    rows = {r["offset"]: r for r in decode_messages(msgs).collect()}
    assert (rows[1]["fthg"], rows[1]["ftag"], rows[1]["hometeam"], rows[1]["psh"]) == (2, 2, "A", 1.5)
    for off in (2, 3, 5):
        assert all(rows[off][c] is None for c in MATCH_COLUMNS)
    assert rows[4]["fthg"] is None and rows[4]["ftag"] == 3 and rows[4]["psh"] is None


def test_enrich_malformed_message(spark):
    msgs = spark.createDataFrame([(0, 1, "{oops")], "partition int, offset long, value string")
    row = enrich(decode_messages(msgs)).first()
    assert row["match_id"] == "d41d8cd9-8f00-b204-e980-0998ecf8427e"
    assert (row["homewinflag"], row["awaywinflag"], row["drawflag"], row["totalgoals"]) == (0, 0, 0, None)
    assert row["processing_ts"] is not None


def test_enrich_shifts_clock_by_seven_hours(spark):
    msgs = spark.createDataFrame([(0, 1, '{"FTR": "H"}')], "partition int, offset long, value string")
    clock = F.lit("2025-01-01 00:00:00").cast("timestamp")
    row = enrich(decode_messages(msgs), clock=clock).select(
        (F.unix_seconds("processing_ts") - F.unix_seconds(clock)).alias("d")).first()
    assert row["d"] == 7 * 3600


def test_storage_rows_drop_incomplete_keys_and_bad_dates(spark):
    msgs = spark.createDataFrame([
        (0, 1, '{"Season": "s", "Div": "X", "Date": "2019-08-10", "HomeTeam": "A", "AwayTeam": "B"}'),
        (0, 2, '{"Season": "s", "Div": "X", "Date": "14/08/93", "HomeTeam": "A", "AwayTeam": "B"}'),
        (0, 3, '{"Season": "s", "Date": "2019-08-10", "HomeTeam": "A", "AwayTeam": "B"}'),
        (0, 4, '{"Div": "X", "Date": "2019-08-10", "HomeTeam": "A", "AwayTeam": "B"}'),
    ], "partition int, offset long, value string")
    rows = storage_rows(enrich(decode_messages(msgs)), keep=("offset",)).collect()
    assert [r["offset"] for r in rows] == [1]


_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
_count = st.one_of(st.none(), st.integers(min_value=-5, max_value=200))
_odds = st.one_of(st.none(), st.floats(min_value=1.01, max_value=50, allow_nan=False))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_text, _text, _text, _text, _text, _count, _count, _odds), min_size=1, max_size=6))
def test_decoding_undoes_encoding(spark, rows):
    """Property: typed match rows survive encode → decode unchanged."""
    data = [(s, d, dt, h, a, g1, g2, p) for s, d, dt, h, a, g1, g2, p in rows]
    df = spark.createDataFrame(
        data, "season string, div string, date string, hometeam string, awayteam string, "
              "fthg int, ftag int, psh double")
    typed = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(
        "double" if c in ("psd", "psa") else ("string" if c in ("ftr", "htr") else "int")).alias(c)
        for c in MATCH_COLUMNS])
    encoded = encode_messages(typed).select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                                            F.col("value").cast("binary").alias("value"))
    back = decode_messages(encoded).select(*MATCH_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, typed.collect()), key=repr)
