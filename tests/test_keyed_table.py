"""The keyed match table: latest version per key, replay-safe, batch-independent."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F
from touchline.operators.maintenance import expire_rows
from touchline.schema import STORED_COLUMNS, STORED_SCHEMA

_MSG = '{{"Season": "2019/2020", "Div": "{div}", "Date": "2019-08-10", "HomeTeam": "Alpha", ' \
       '"AwayTeam": "Beta", "FTHG": {h}, "FTAG": 0, "FTR": "{r}"}}'


def _messages(spark, rows):
    return spark.createDataFrame(
        [("match-feed", p, o, v) for p, o, v in rows],
        "topic string, partition int, offset long, value string",
    ).withColumn("value", F.col("value").cast("binary")).withColumn(
        "timestamp", F.current_timestamp())


def _stored(spark, rows):
    out = []
    for season, div, date, mid, fthg in rows:
        row = dict.fromkeys(STORED_COLUMNS)
        row.update(season=season, div=div, date=date, match_id=mid, hometeam="Old", awayteam="Side",
                   fthg=fthg, written_at=dt.datetime(2024, 1, 1))
        out.append(tuple(row[c] for c in STORED_COLUMNS))
    return spark.createDataFrame(out, STORED_SCHEMA)


def test_expiry_counts_from_write_time(spark):
    as_of = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, written in enumerate([dt.datetime(2025, 1, 31), dt.datetime(2024, 2, 2),
                                 dt.datetime(2024, 2, 2, 0, 0, 1)]):
        row = dict.fromkeys(STORED_COLUMNS)
        row.update(season="1993/1994", div="X", date=dt.date(1993, 8, 14), match_id=f"m{i}",
                   written_at=written)
        rows.append(tuple(row[c] for c in STORED_COLUMNS))
    kept = expire_rows(spark.createDataFrame(rows, STORED_SCHEMA), as_of).collect()
    # 2024-02-02 00:00:00 is exactly 365 days before 2025-02-01: expired.
    assert sorted(r["match_id"] for r in kept) == ["m0", "m2"]


_PLAYS = st.lists(st.tuples(st.sampled_from(["X", "Y"]), st.integers(0, 5), st.integers(0, 1)),
                  min_size=1, max_size=12)
