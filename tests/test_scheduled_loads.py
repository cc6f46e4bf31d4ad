"""Scheduled loads into stores of the caller's: what the runs report, resume and repeat."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from touchline.operators.arrivals import with_arrival_day
from touchline.sources import  topic
from touchline.sources.tables import read_table
from touchline.streaming import scheduled


class JsonFolder(DataSource):
    """A store of JSON files, for tests: a batch appears when all of its tasks have written."""

    @classmethod
    def name(cls):
        return "json_folder"

    def writer(self, schema, overwrite):
        return JsonFolderWriter(self.options["path"], self.options["batch_id"])


class JsonFolderWriter(DataSourceWriter):
    def __init__(self, path, batch):
        self.path, self.batch = path, batch

    def write(self, rows):
        from pyspark import TaskContext
        folder = f"{self.path}/unfinished-{self.batch}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{TaskContext.get().partitionId()}.json", "w") as out:
            out.writelines(json.dumps(row.asDict(), default=str) + "\n" for row in rows)
        return WriterCommitMessage()

    def commit(self, messages):
        done, unfinished = f"{self.path}/batch-{self.batch}", f"{self.path}/unfinished-{self.batch}"
        shutil.rmtree(done, ignore_errors=True)
        os.makedirs(unfinished, exist_ok=True)
        os.rename(unfinished, done)

    def abort(self, messages):
        shutil.rmtree(f"{self.path}/unfinished-{self.batch}", ignore_errors=True)


def stored_rows(path):
    return [json.loads(line) for folder, _, names in os.walk(path) if "unfinished" not in folder
            for name in names for line in open(f"{folder}/{name}")]


def test_arrival_day_is_that_of_the_latest_timestamp_so_far(spark):
    day = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    hours = {0: [1, 25, 23, 26, 80, 70, 81], 1: [30, 2, 3], 2: [23]}
    rows = [("t", p, i * 3, day + dt.timedelta(hours=h)) for p, own in hours.items() for i, h in enumerate(own)]
    found = {(r["partition"], r["offset"]): r["day"].day for r in with_arrival_day(spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp")).collect()}
    assert found == {(p, i * 3): 1 + max(own[:i + 1]) // 24 for p, own in hours.items() for i in range(len(own))}


def test_no_runs(spark, sf0001, scratch):
    stored = read_table(spark, sf0001, "stored_matches")
    assert scheduled.load_report(spark, scratch, stored, stored).count() == 0
