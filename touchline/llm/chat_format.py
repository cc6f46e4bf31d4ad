"""Chat logs as training texts, without the snapshots that longer logs contain.

A chat service often logs a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  Every turn gets a hash of all
turns up to it; a conversation whose last hash appears inside a longer one is a
snapshot of it.  An anti-join drops the snapshots before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.texts import col, stored

KEY = "conv_id"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per conversation and turn: its ``place`` (from 1), ``prefix``, which is equal for equal
    beginnings, and whether the conversation goes on (``more``).

    The prefix is a running sum of hashes of place, role and text, so a very
    long conversation is summed as a stream and never held in memory.
    """
    slim = turns.select(col(KEY), "turn", F.xxhash64(F.coalesce("role", F.lit("")), F.col("role").isNull(),
                                                     F.coalesce("text", F.lit(""))).alias("said")).distinct()
    order = Window.partitionBy(KEY).orderBy("turn", "said")
    numbered = slim.withColumn("place", F.row_number().over(order))
    running = Window.partitionBy(KEY).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return numbered.select(
        KEY, "place", F.sum(F.xxhash64("place", "said").cast("decimal(20,0)")).over(running).alias("prefix"),
        F.lead(F.lit(True), 1, False).over(Window.partitionBy(KEY).orderBy("place")).alias("more"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids of the conversations that are not the beginning of a longer one; of equal
    ones, the smallest id."""
    hashes = stored(prefix_hashes(turns), "turn-prefixes")
    inner = hashes.where("more").select("place", "prefix").distinct()
    whole = hashes.where("NOT more").groupBy("place", "prefix").agg(F.min(KEY).alias(KEY))
    return whole.join(inner, ["place", "prefix"], "left_anti").select(KEY, F.col("place").alias("n_turns"))


def rendered(turn: Column) -> Column:
    """One turn in the chat template; a turn without a role is the user's."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of every maximal conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, NULL first; a repeated row counts
    once.  A NULL text is an empty one, and rows with a NULL ``conv_id`` form
    one conversation.
    """
    kept = maximal_conversations(turns).withColumnRenamed(KEY, "kept")
    own = turns.select(KEY, "turn", "role", "text").join(kept, F.col(KEY).eqNullSafe(F.col("kept")))
    said = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), F.col("role").isNull(),
                                       F.coalesce("text", F.lit(""))).alias("said"), "role", "text")
    return own.groupBy(KEY).agg(F.first("n_turns").alias("n_turns"), F.array_sort(F.collect_set(said)).alias("turns")
                                ).select(KEY, "n_turns", F.array_join(F.transform("turns", rendered), "").alias("text"))
