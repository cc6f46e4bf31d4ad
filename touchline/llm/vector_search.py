"""Approximate nearest neighbours over a hierarchical k-means tree.

The tree is fitted to a bounded sample and places every vector in a leaf.  A
query walks the tree best bin first: a priority queue holds the branches not
yet taken, nearest first, so leaves come out in the order in which they are
worth visiting (Muja and Lowe, 2014).  How many leaves to visit is calibrated:
for some queries the true neighbours are found by comparing with all vectors,
and visits are widened until the wanted recall is reached.

Vectors are compared by cosine.  Queries meet the vectors of their leaves in a
join; crowded leaves are split into blocks, so no task holds a whole one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.texts import col, hashed_sample, map_batches, ship_library, stored

CLOSE = 1e-12  # beyond any rounding error of a cosine


@dataclass
class Tree:
    """A node per row: its centre, its children (from, to), and its leaf number or -1."""

    centres: np.ndarray
    children: np.ndarray
    leaf: np.ndarray

    def leaves(self, vector: np.ndarray) -> Iterator[int]:
        """Leaf numbers, in the order of a best-bin-first walk."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            while self.leaf[node] < 0:
                low, high = self.children[node]
                near = 1 - self.centres[low:high] @ vector
                best = int(near.argmin())
                for i, distance in enumerate(near.tolist()):
                    if i != best:
                        heapq.heappush(queue, (distance, low + i))
                node = low + best
            yield int(self.leaf[node])

    def leaves_to_search(self, vector: np.ndarray, visits: int, sizes: np.ndarray, least: int) -> list[int]:
        """The first ``visits`` leaves of the walk, and the next ones until all hold ``least`` vectors."""
        found, held = [], 0
        for leaf in self.leaves(vector):
            if len(found) >= visits and held >= least:
                break
            found.append(leaf)
            held += int(sizes[leaf])
        return found

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every level."""
        node = np.zeros(len(vectors), np.int64)
        while (open_rows := np.flatnonzero(self.leaf[node] < 0)).size:
            for n in np.unique(node[open_rows]):
                rows = open_rows[node[open_rows] == n]
                low, high = self.children[n]
                node[rows] = low + (vectors[rows] @ self.centres[low:high].T).argmax(axis=1)
        return self.leaf[node]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_size: int = 50, steps: int = 8, seed: int = 0) -> Tree:
    """Split unit vectors by k-means, again and again, until at most ``leaf_size`` share a leaf."""
    rng = np.random.default_rng(seed)
    centres, children, leaf = [sample.mean(axis=0) if len(sample) else np.zeros(1)], [(0, 0)], [-1]
    todo, leaves = [(0, sample)], 0
    while todo:
        node, own = todo.pop()
        distinct = np.unique(own, axis=0) if len(own) > leaf_size else own[:1]
        if len(distinct) <= branches:
            leaf[node] = leaves
            leaves += 1
            continue
        middle = distinct[rng.choice(len(distinct), branches, replace=False)]
        for _ in range(steps):
            of = (own @ middle.T).argmax(axis=1)
            sums = np.zeros_like(middle)
            np.add.at(sums, of, own)
            size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
            middle = np.where(size > 0, sums / np.maximum(size, 1e-300), middle)
        of = (own @ middle.T).argmax(axis=1)
        if len(np.unique(of)) < 2:
            leaf[node] = leaves
            leaves += 1
            continue
        children[node] = (len(centres), len(centres) + branches)
        for i in range(branches):
            todo.append((len(centres), own[of == i]))
            centres.append(middle[i])
            children.append((0, 0))
            leaf.append(-1)
    return Tree(np.array(centres), np.array(children), np.array(leaf))


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            k: int) -> pd.DataFrame:
    """The ``k`` nearest of some vectors to each query, itself left out: largest cosine
    first, ties to the smaller id.

    A matrix product finds who can be among them; their cosines are then taken
    one by one, so that equal vectors get equal scores wherever they are.
    """
    found = []
    length, query_length = (np.sqrt((m * m).sum(axis=1)) for m in (vectors, queries))
    for i in range(0, len(queries), 256):
        part = slice(i, i + 256)
        rough = (queries[part] @ vectors.T) / np.outer(query_length[part], length)
        rough[query_ids[part][:, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -2.0)
        q, v = np.nonzero(rough >= np.maximum(least, -2.0)[:, None] - CLOSE)
        score = (queries[part][q] * vectors[v]).sum(axis=1) / (query_length[part][q] * length[v])
        table = pd.DataFrame({"query_id": query_ids[part][q], "vec_id": ids[v], "score": score})
        table = table.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(table.groupby("query_id").head(k))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.Array):
        column = pd.Series(column.to_pandas())
    return np.stack(column.to_list()).astype(np.float64) if len(column) else np.zeros((0, 1))


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v`` of the vectors that have a cosine: not NULL, not all zero, and finite throughout."""
    v = F.transform(col(vector), lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.select(col(key).cast("bigint").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def search(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, sample: int = 20_000,
           tests: int = 100, block: int = 20_000, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query.

    Queries are the rows where ``is_query`` (over ``id``) holds; every other row is a
    candidate.  The tree is fitted to ``sample`` vectors, visits are calibrated
    on ``tests`` queries for ``recall`` and go on until ``k`` candidates are reached, if
    there are so many, and leaves are searched in blocks of about ``block`` vectors.  Vectors that are NULL, zero or not finite take no part,
    nor do those of another length than most (of equally many, the longer).  Rows that share an id
    are candidates one by one, but never for their own id.
    """
    rows = stored(usable(vectors, key, vector), "vectors")
    ship_library(vectors.sparkSession)
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("v") == usual["size"])
    fitted = matrix(pd.Series([r["v"] for r in hashed_sample(rows, F.col("id"), sample).collect()]))
    tree = fit_tree(unit(fitted))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                leaf = tree.place(unit(matrix(b.column(1))))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf)], names=["id", "v", "leaf"])

    placed = stored(map_batches(rows, place, "id bigint, v array<double>, leaf bigint"), "placed-vectors")
    queries = placed.where(is_query)
    visits = calibrate(placed, queries, tree, k, recall, tests)

    # A leaf with many vectors is searched in several blocks, each by all of its queries.
    blocks = stored(placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")), "leaf-sizes").select(
        "leaf", "n", F.ceil(F.col("n") / block).alias("blocks"))
    sizes = np.zeros(tree.leaf.max() + 1, np.int64)
    for r in blocks.collect():
        sizes[r["leaf"]] = r["n"]
    blocks = blocks.drop("n")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            order = [tree.leaves_to_search(v, visits, sizes, k + own) for v, own in zip(
                unit(matrix(b.column(1))), b.column(2).to_pylist(), strict=True)] if b.num_rows else []
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(order, pa.list_(pa.int64()))],
                                             names=["id", "v", "leaves"])

    # Rows with the id of a query are no candidates for it, so that many more are to be reached.
    own = queries.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    part = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    members = placed.join(blocks, "leaf").select("leaf", part, "id", "v")
    asked = (map_batches(queries.join(own, "id").select("id", "v", "own"), visit, "id bigint, v array<double>, leaves array<bigint>")
             .select("id", "v", F.explode("leaves").alias("leaf")).join(blocks, "leaf")
             .select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "v"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(left["id"].to_numpy(), matrix(left["v"]), right["id"].to_numpy(), matrix(right["v"]), k)

    found = (asked.groupBy("leaf", "block").cogroup(members.groupBy("leaf", "block"))
             .applyInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    return top(found, k).select("query_id", "rank", "vec_id", "score")


def calibrate(placed: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float, tests: int) -> int:
    """The fewest leaves to visit so that ``tests`` queries find ``recall`` of their true neighbours."""
    asked = hashed_sample(queries, F.col("id"), tests).collect()
    if not asked:
        return 1
    ids, vectors = np.array([r["id"] for r in asked]), matrix(pd.Series([r["v"] for r in asked]))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = np.asarray(b.column(0))
            found = nearest(ids, vectors, own, matrix(b.column(1)), k) if len(own) else pd.DataFrame(
                {"query_id": [], "vec_id": [], "score": []})
            leaf = pd.Series(np.asarray(b.column(2)), own).groupby(level=0).first()
            found["leaf"] = leaf.reindex(found["vec_id"]).to_numpy()
            yield pa.RecordBatch.from_pandas(found.astype(
                {"query_id": "int64", "vec_id": "int64", "score": "float64", "leaf": "int64"}), preserve_index=False)

    true = top(map_batches(placed, exact, "query_id bigint, vec_id bigint, score double, leaf bigint"), k).collect()
    at = {i: {leaf: n for n, leaf in enumerate(tree.leaves(v), 1)} for i, v in zip(
        ids.tolist(), unit(vectors), strict=True)}
    needed = sorted(at[r["query_id"]][r["leaf"]] for r in true)
    return needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1] if needed else 1
