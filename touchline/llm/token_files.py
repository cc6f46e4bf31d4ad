"""Documents in flat token files: where each starts, and how many tokens it has.

A flat token file is nothing but ids of fixed width, one document after the
other, each closed by an end-of-document id, with no index beside it.  Files of
any size are read in blocks by many tasks.  Every task finds the end ids of its
block with one vectorised comparison; a document that crosses blocks is stitched
together by a prefix scan over the blocks of its file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.texts import map_batches, stored


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return FileSystem.from_uri(path)


def block_ends(path: str, offset: int, size: int, length: int, end: int, dtype: str) -> np.ndarray:
    """Places of the end ids in ``size`` bytes from ``offset``, counted in ids from the start of
    the file.  A last document that is not closed ends where the file of ``length`` bytes does."""
    width = np.dtype(dtype).itemsize
    store, inner = open_store(path)
    with store.open_input_file(inner) as f:
        f.seek(offset)
        data = f.read(size)
    ids = np.frombuffer(data, dtype, len(data) // width)
    ends = np.flatnonzero(ids == end) + offset // width
    if offset + size >= length and len(ids) and ids[-1] != end:
        ends = np.r_[ends, offset // width + len(ids)]
    return ends


def scan_documents(spark: SparkSession, folder: str, end: int, dtype: str = "<u2",
                   block_bytes: int = 1 << 25) -> DataFrame:
    """``path``, ``document`` (from 0), ``start`` and ``n_tokens``, the end id not counted, for
    every document of the token files in ``folder``.

    ``dtype`` is the numpy type of an id, ``end`` the end-of-document id.  An
    end id right after another closes an empty document.  Empty files hold
    none, and bytes at the end of a file that are not a whole id are ignored.
    """
    block_bytes -= block_bytes % np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    blocks = files.where("length > 0").select("path", "length", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("length") - 1) / block_bytes))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                ends = block_ends(row["path"], row["block"] * block_bytes, block_bytes, row["length"], end, dtype)
                yield pa.RecordBatch.from_pydict({"path": [row["path"]], "block": [row["block"]], "ends": [ends]})

    spread = blocks.repartition("path", "block")
    found = stored(map_batches(spread, scan, "path string, block bigint, ends array<bigint>"), "block-ends")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"))
    each = found.join(carried, ["path", "block"]).select(
        "path", "documents", F.posexplode(F.arrays_zip(
            F.col("ends").alias("end"),
            F.concat(F.array("last"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))).alias("previous")
        )).alias("i", "at")).where("at.end IS NOT NULL")
    return each.select("path", (F.col("documents") + F.col("i")).alias("document"),
                       (F.col("at.previous") + 1).alias("start"),
                       (F.col("at.end") - F.col("at.previous") - 1).alias("n_tokens"))
