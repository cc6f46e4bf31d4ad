"""Restoring the keyed match table from a backup and the document log."""

from __future__ import annotations

import datetime as dt

from touchline.operators.maintenance import restore_matches
from touchline.plans.upkeep import restore_match_store
from touchline.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, MATCH_KEY, STORED_COLUMNS, STORED_SCHEMA
from touchline.sources.tables import read_table


def test_the_version_written_last_wins_whole(spark):
    noon, day = dt.datetime(2025, 1, 1, 12), dt.date(2024, 8, 17)
    ahead, second = dt.timedelta(hours=7), dt.timedelta(seconds=1)
    same = {"season": "s", "div": "X"}
    backup = [{"match_id": "old", "fthg": 1}, {"match_id": "new", "fthg": 1}, {"match_id": "tie", "fthg": 1, "ftr": "H"}]
    docs = [
        {"match_id": "old", "fthg": 2, "processing_ts": noon + ahead - second},
        {"match_id": "new", "fthg": 2, "processing_ts": noon + ahead + second},
        {"match_id": "tie", "fthg": 2, "processing_ts": noon + ahead, "doc_id": "a"},
        {"match_id": "tie", "fthg": 3, "processing_ts": noon + ahead, "doc_id": "b"},
        {"match_id": "log", "fthg": 4, "processing_ts": noon + ahead},
        {"match_id": "bad", "date": "2019-02-30", "processing_ts": noon},
        {"match_id": "none", "div": None, "processing_ts": noon}]
    stored = spark.createDataFrame([tuple((same | {"date": day, "written_at": noon} | r).get(c) for c in STORED_COLUMNS)
                                    for r in backup], STORED_SCHEMA)
    log = spark.createDataFrame([tuple((same | {"date": "2024-08-17", "doc_id": "d"} | r).get(c) for c in DOCUMENT_COLUMNS)
                                 for r in docs], DOCUMENT_SCHEMA)
    found = {r["match_id"]: (r["fthg"], r["ftr"], r["written_at"]) for r in restore_matches(stored, log).collect()}
    assert found == {"old": (1, None, noon), "new": (2, None, noon + second), "tie": (3, None, noon),
                     "log": (4, None, noon)}


def test_restoring_again_changes_nothing(spark, odd):
    once = restore_match_store(spark, odd)
    again = restore_matches(once, read_table(spark, odd, "match_documents"))
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0
    assert read_table(spark, odd, "stored_matches").join(once, MATCH_KEY, "left_anti").count() == 0
