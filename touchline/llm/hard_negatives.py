"""Hard negatives for contrastive training, found by scanning vectors dimension by dimension.

For an anchor, some rows of its own label are positives.  Its hard negatives are
rows of other labels that score almost as high as a positive, but not so high that
they may be positives themselves: their scores lie in a window below it.

Blocks of rows are held as columns, one per dimension (de Vries et al., 2002).
An anchor reads the columns in descending order of its own components.  After
each few columns, the least and greatest value of every column still to come
bound what a row's score can become, and rows that can reach no window, or no
place among the first of one, are dropped.  Few rows are left to be scored whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.texts import col, ship_library, stored

STEP = 8  # columns read between two looks at the bounds
EXACT = 2.0 ** 53  # whole numbers up to here are exact as doubles


@dataclass
class Block:
    """Some rows: a column per dimension with its least and greatest value, ids and labels."""

    columns: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    def __post_init__(self):
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def first(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]],
              k: int) -> list[list[tuple[int, int]]]:
        """For each window (least, greatest score), the ``k`` highest (score, id) of ``rows`` in it."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the columns from a place on can still add, at least and at most.
        least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
        score = np.zeros(len(rows), self.columns.dtype)
        for start in range(0, len(order), STEP):
            read = order[start:start + STEP]
            score = score + anchor[read] @ self.columns[np.ix_(read, rows)]
            low, high = score + least[min(start + STEP, len(order))], score + most[min(start + STEP, len(order))]
            alive = np.zeros(len(rows), bool)
            for bottom, top in windows:
                sure = low[(low >= bottom) & (high <= top)]
                if len(sure) > k:
                    bottom = max(bottom, np.partition(sure, -k)[-k])
                alive |= (high >= bottom) & (low <= top)
            rows, score = rows[alive], score[alive]
        found = []
        for bottom, top in windows:
            inside = np.flatnonzero((score >= bottom) & (score <= top))
            best = inside[np.lexsort((self.ids[rows[inside]], -score[inside]))[:k]]
            found.append([(int(score[i]), int(self.ids[rows[i]])) for i in best])
        return found


def whole_numbers(*tables: pa.Table) -> list[np.ndarray]:
    """Column ``v`` of each table as a matrix, a row per dimension, in a type that scores them exactly."""
    found = []
    for table in tables:
        lists = table.column("v").combine_chunks()
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        found.append(flat.reshape(len(lists), -1).T)
    reach = math.prod(float(np.abs(m).max(initial=1)) for m in found) * len(found[0])
    return [np.ascontiguousarray(m) if reach < EXACT else m.astype(np.int64).astype(object) for m in found]


def vectors_of(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``v``, the components times ``scale`` rounded down, of all complete rows."""
    v = F.transform(col(vector), lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = rows.select(col(key).cast("bigint").alias("id"), col(label).cast("bigint").alias("label"), v.alias("v"))
    kept = kept.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("v") > 0))
    return kept.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90), scale: int = 256, block: int = 100_000, group: int = 20_000,
         key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Scores are inner products of the components times ``scale``, rounded down; higher
    ones come first, ties by the smaller id.  Anchors are the rows where ``is_anchor``
    (over ``id``) holds.  Their positives are the first ``positives`` other rows of their label, and
    for each the first ``negatives`` rows of other labels are returned whose score is
    between ``window`` percent of the positive's.  If there are fewer, all are taken.

    Rows with a NULL id, label, vector or component, an empty vector or one that is not
    finite take no part; vectors are compared with those of their own length.
    Rows that share an id count one by one, but never for their own id.  An anchor
    without positives gives no rows, nor does an empty table.  Other columns are ignored.

    Every anchor meets every row, in blocks of about ``block`` rows and ``group`` anchors
    that are drawn by hash, so no label or repeated row makes one of them larger.
    """
    spark = rows.sparkSession
    ship_library(spark)
    vectors = stored(vectors_of(rows, key, label, vector, scale).select(
        "*", F.size("v").alias("size"), F.monotonically_increasing_id().alias("row")), "whole-vectors")
    blocks = max(math.ceil(vectors.count() / block), spark.sparkContext.defaultParallelism)
    anchors = vectors.where(is_anchor).withColumnRenamed("row", "anchor")
    groups = max(math.ceil(anchors.count() / group), 1)
    anchors = anchors.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(groups)))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))

    members = vectors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).select(
        "*", every(groups).alias("part")).groupBy("size", "part", "block")

    def scan(asked: DataFrame, find, schema: str) -> DataFrame:
        """``find`` applied to each group of ``asked`` anchors with each block of rows."""
        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            found = []
            if left.num_rows and right.num_rows:
                queries, columns = whole_numbers(left, right)
                held = Block(columns, right.column("id").to_numpy(), right.column("label").to_numpy())
                for anchor, row in zip(queries.T, left.drop(["v"]).to_pylist(), strict=True):
                    found += find(held, np.ascontiguousarray(anchor), row)
            return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))],
                                        names=names)

        names = [part.split()[0] for part in schema.split(", ")]
        return (asked.select("*", every(blocks).alias("block")).groupBy("size", "part", "block")
                .cogroup(members).applyInArrow(compare, schema))

    def alike(held: Block, anchor: np.ndarray, row: dict) -> list[tuple]:
        others = np.flatnonzero((held.labels == row["label"]) & (held.ids != row["id"]))
        return [(row["anchor"], *hit) for hit in held.first(anchor, others, [(-np.inf, np.inf)], positives)[0]]

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = scan(anchors, alike, "anchor bigint, score bigint, id bigint").withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= positives)
    near = near.groupBy("anchor").agg(F.collect_list(F.struct("place", "id", "score")).alias("positives"))
    pairs = stored(anchors.join(near, "anchor"), "positives")
    lowest, highest = window

    def unlike(held: Block, anchor: np.ndarray, row: dict) -> list[tuple]:
        others = np.flatnonzero((held.labels != row["label"]) & (held.ids != row["id"]))
        scores = [p["score"] for p in row["positives"]]
        windows = [(-(-lowest * s // 100), highest * s // 100) for s in scores]
        return [(row["anchor"], row["id"], p["place"], p["id"], p["score"], *hit) for p, hits in zip(
            row["positives"], held.first(anchor, others, windows, negatives), strict=True) for hit in hits]

    found = scan(pairs, unlike, "anchor bigint, anchor_id bigint, place bigint, positive_id bigint, positive_score bigint, "
                                "negative_score bigint, negative_id bigint")
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
