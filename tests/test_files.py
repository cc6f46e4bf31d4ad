"""File sources and sinks: CSV read by header name, lossless exports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import random

import pytest

from tests.frames import assert_same_rows, rows_of
from touchline.schema import STORED_COLUMNS, STORED_SCHEMA
from touchline.sources.export import export_table, read_export


def _awkward_rows(spark):
    base = dict.fromkeys(STORED_COLUMNS)
    rows = []
    for i, (home, away, ftr) in enumerate([
        ('Alpha, "the" Club', "Bêta\nNewline", ""),
        ("  padded  ", "", None),
        ("日本", "Ωmega", "H"),
    ]):
        r = dict(base)
        r.update(season="2019/2020", div="X", date=dt.date(2019, 8, 10 + i), match_id=f"m{i}",
                 hometeam=home, awayteam=away, ftr=ftr, fthg=i or None, psh=1.75 if i else None,
                 psd=float("nan") if i == 2 else 3.0,
                 written_at=dt.datetime(2024, 5, 6, 7, 8, 9, 123456))
        rows.append(tuple(r[c] for c in STORED_COLUMNS))
    return spark.createDataFrame(rows, STORED_SCHEMA)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_export_reads_back_unchanged(spark, scratch, fmt):
    df = _awkward_rows(spark)
    export_table(df, f"{scratch}/{fmt}", fmt)
    back = read_export(spark, f"{scratch}/{fmt}", STORED_SCHEMA, fmt)
    assert_same_rows(rows_of(back), rows_of(df))
