"""When messages arrived, by their place in the topic.

Message timestamps can step back a little.  A message therefore belongs to the day
of the latest timestamp at or before its offset in its topic partition, so that every
day is one unbroken range of offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_offsets(messages: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``day``, ``first_offset`` and ``next_offset`` (NULL: no end) of each day with messages.

    A day begins with the first message stamped on it or on a later one.  Messages are
    reduced to one row per partition and date before anything is ordered.
    """
    dated = messages.groupBy("topic", "partition", F.to_date("timestamp").alias("day")).agg(
        F.min("offset").alias("offset"))
    days = Window.partitionBy("topic", "partition").orderBy("day")
    begun = dated.withColumn("first_offset", F.min("offset").over(days.rowsBetween(0, Window.unboundedFollowing)))
    ranges = begun.withColumn("next_offset", F.lead("first_offset").over(days))
    return ranges.where(F.col("next_offset").isNull() | (F.col("next_offset") > F.col("first_offset"))).select(
        "topic", "partition", "day", "first_offset", "next_offset")


def with_arrival_day(messages: DataFrame) -> DataFrame:
    """``messages`` with the ``day`` each belongs to."""
    m, d = messages.alias("m"), day_offsets(messages).alias("d")
    inside = (F.col("m.offset") >= F.col("first_offset")) & (
        F.col("next_offset").isNull() | (F.col("m.offset") < F.col("next_offset")))
    same = F.col("m.topic").eqNullSafe(F.col("d.topic")) & (F.col("m.partition") == F.col("d.partition"))
    return m.join(d, same & inside).select("m.*", "d.day")
