"""Helpers of the text operators: whole texts as bytes inside Arrow batches.

Texts travel as UTF-8 bytes, because ``bytes.split()`` and ``bytes.lower()``
know exactly the six ASCII white-space characters and the letters A-Z, which
is how words and case are defined here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.session import ship_library, work_dir
from touchline.sources.tables import write_table

TEXT = "__text"

# Where a row is stored: its file and its number in it.  Numbers are looked up by pages.
FILE, ROW = "__file", "__row"
PAGE_ROWS = 4096
MOST_SENT = 25_000_000

# Texts that a task turns into Python objects at once.
SLICE = 500

# Turns the texts of a batch into the values of the added columns, column by column.
Compute = Callable[[list[bytes | None]], list]


def col(name: str) -> Column:
    """Column ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def fold_of(id_column: Column, folds: int) -> Column:
    """A stable fold number per id: CRC-32 of the id as text, modulo ``folds``."""
    return F.pmod(F.crc32(id_column.cast("string")), F.lit(folds))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df`` with ``run`` applied to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


@contextmanager
def short_batches(spark: SparkSession, rows: int = 512) -> Iterator[None]:
    """Arrow batches of at most ``rows`` rows in the jobs that run inside; then the session's own size again.

    Spark fills a batch by the number of rows, 10,000 unless set, whatever their size.  With whole
    texts that is tens of megabytes in every task, held by Spark and by its Python worker.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = int(spark.conf.get(name))
    spark.conf.set(name, str(min(own, rows) if own > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, str(own))


def map_texts(docs: DataFrame, keep: list[str], fields: str, start: Callable[[], Compute],
              text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` plus the columns ``fields`` (DDL), computed from whole texts.

    ``start`` is called once per task and returns the function that handles
    each batch of texts, so a task can carry state from batch to batch.  A
    kept column whose name is among ``fields`` is replaced.  One narrow stage.
    """
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    source = docs.select(*[col(c) for c in keep if c.lower() not in taken],
                         col(text).cast("binary").alias(TEXT))
    schema = StructType(source.schema.fields[:-1] + added.fields)
    names, types = schema.names, [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            values = compute(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(v, t) for v, t in zip(values, types, strict=True)],
                names=names)

    return map_batches(source, run, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, which
    cuts its lineage and survives the loss of executors."""
    return write_table(df, work_dir(df.sparkSession, label))


def with_places(docs: DataFrame) -> DataFrame:
    """``docs`` with where each row is stored: FILE and ROW.

    Rows read straight from Parquet files have a place already; others are stored first.
    """
    node = docs._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.children().head()
    if not (node.nodeName() == "LogicalRelation" and "Relation" in node.toString() and "parquet" in node.toString()):
        docs = stored(docs, "placed-documents")
    place = docs.metadataColumn("_metadata")
    return docs.select(*map(col, docs.columns), place["file_path"].alias(FILE), place["row_index"].alias(ROW))


def repeated(placed: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of ``placed`` (from ``with_places``), each as often as ``copies`` (FILE, ROW, ``copies``) says;
    without the places, and without rows that it does not name.

    Rows are found again where they are read, by a compact table of the places, so no text is
    shuffled while that table has at most MOST_SENT places (100 MB); with more, Spark chooses the join.
    """
    within, page = (F.col(ROW) % PAGE_ROWS).cast("smallint"), F.floor(F.col(ROW) / PAGE_ROWS).alias("__page")
    pages = stored(copies.groupBy(F.col(FILE).alias("__in"), page).agg(F.map_from_entries(F.collect_list(
        F.struct(within, F.col("copies").cast("smallint")))).alias("__copies")), "row-places")
    named = pages.agg(F.sum(F.size("__copies"))).first()[0] or 0
    rows = placed.select("*", page.alias("__own_page")).join(
        F.broadcast(pages) if named <= MOST_SENT else pages,
        (F.col(FILE) == F.col("__in")) & (F.col("__own_page") == F.col("__page")))
    times = F.coalesce(F.try_element_at("__copies", within), F.lit(0).cast("smallint"))
    names = [c for c in placed.columns if c not in (FILE, ROW)]
    rows = rows.select(*map(col, names), times.alias("__times")).where(F.col("__times") > 0)
    again = F.explode(F.array_repeat(F.lit(0), F.col("__times").cast("int")))
    return rows.select(*map(col, names), again.alias("__copy")).select(*map(col, names))


def hashed_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """``size`` of ``rows``, chosen by a hash of ``key``, or all if there are fewer.

    Only rows with a low hash, about four times as many as wanted, compete for
    a place, so what reaches the driver does not grow with the number of tasks.
    """
    share = min(1.0, 4 * size / max(rows.count(), 1))
    place = F.xxhash64(key)
    low = rows if share == 1 else rows.where(place < int((share - 0.5) * 2.0 ** 64))
    return low.orderBy(place).limit(size)


def sample_stretches(docs: DataFrame, size: int, window: int, key: str = "doc_id", text: str = "text") -> list[str]:
    """A stretch of up to ``window`` characters from each of ``size`` documents with a text."""
    start = F.pmod(F.xxhash64(col(key)), F.greatest(F.length(col(text)) - window, F.lit(1))).cast("int") + 1
    chosen = hashed_sample(docs.where(col(text).isNotNull()), col(key), size)
    return [r[0] for r in chosen.select(col(text).substr(start, F.lit(window))).collect()]
