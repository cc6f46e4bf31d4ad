"""The match stream as a scheduled job, with an account of what each run wrote.

Each run resumes both stores from their checkpoints, takes the messages that arrived
since the last one, and ends.  An account beside the checkpoints holds, per batch, how
many messages each match key had; a batch that is repeated replaces its account.  The
report is computed from the accounts alone, so it works for any store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import parse_match_date
from touchline.schema import MATCH_KEY
from touchline.sources import keyed
from touchline.sources.sinks import BatchWriter, both
from touchline.streaming import match_stream

REPORT = "day date, messages bigint, skipped bigint, keys_added bigint, keys_replaced bigint, table_rows bigint, log_rows bigint"


def account(path: str, day: dt.date) -> BatchWriter:
    """A writer that counts the documents of a batch by match key, under the ``day`` of the run.
    Those with an incomplete key, which the keyed table leaves out, count under a NULL date."""
    def write(documents: DataFrame, batch_id: int) -> None:
        date = parse_match_date(F.col("date"))
        complete = date.isNotNull() & F.col("season").isNotNull() & F.col("div").isNotNull()
        keys = {"season": F.col("season"), "div": F.col("div"), "date": date, "match_id": F.col("match_id")}
        counted = documents.select(*[F.when(complete, key).alias(name) for name, key in keys.items()]).groupBy(
            *MATCH_KEY).agg(F.count(F.lit(1)).alias("messages"))
        counted.withColumn("day", F.lit(day)).write.mode("overwrite").parquet(keyed.batch_path(path, batch_id))
    return write


def run_load(spark: SparkSession, messages: DataFrame, table: str | BatchWriter, log: str | BatchWriter,
             checkpoint: str, day: dt.date) -> None:
    """One run: take the ``messages`` that no earlier run with this ``checkpoint`` took, upsert them into
    ``table``, append them to ``log``, and account for them under ``day``.

    Each store is a folder or a writer of the caller's (see :mod:`touchline.sources.sinks`).
    """
    accounted = both(match_stream.log_writer(log), account(f"{checkpoint}/accounts", day))
    match_stream.run_match_stream(spark, messages, table, accounted, checkpoint)


def load_report(spark: SparkSession, checkpoint: str, stored: DataFrame, documents: DataFrame) -> DataFrame:
    """What each day's run wrote, given the keyed table (``stored``) and the log (``documents``) before the first one.

    ``messages`` taken, of which ``skipped`` had an incomplete key; ``keys_added`` to the table and
    ``keys_replaced`` in it; and the rows of both stores after the run.  Days without messages have no row.
    """
    path = f"{checkpoint}/accounts"
    if not keyed.has_batches(spark, path):
        return spark.createDataFrame([], REPORT)
    taken = spark.read.parquet(f"{path}/batch_id=*")
    totals = taken.groupBy("day").agg(
        F.sum("messages").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("messages"))), F.lit(0)).alias("skipped"))
    keys = taken.where(F.col("date").isNotNull()).select("day", *MATCH_KEY).distinct()
    new = keys.groupBy(*MATCH_KEY).agg(F.min("day").alias("day")).join(stored.select(*MATCH_KEY), MATCH_KEY, "left_anti")
    runs = (totals.join(keys.groupBy("day").agg(F.count(F.lit(1)).alias("keys")), "day", "left")
            .join(new.groupBy("day").agg(F.count(F.lit(1)).alias("added")), "day", "left").fillna(0, ["keys", "added"]))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per run
    return runs.select(
        "day", "messages", "skipped", F.col("added").alias("keys_added"), (F.col("keys") - F.col("added")).alias("keys_replaced"),
        (F.sum("added").over(so_far) + stored.count()).alias("table_rows"),
        (F.sum("messages").over(so_far) + documents.count()).alias("log_rows"))
