r"""Distributed export of a table as CSV, JSON or Parquet that reads back unchanged.

Each task writes its own files, so the export scales with the cluster.
The text formats are configured for a lossless round trip: in CSV, NULL is
written as ``\N`` (the Hive and PostgreSQL convention) and empty text as
``""``, so the two stay distinct; white space is kept, quotes are doubled,
quoted line breaks are allowed, and timestamps keep microseconds.  Text that
starts with a backslash gets one more, so that the text ``\N`` is not NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

FORMATS = ("csv", "json", "parquet")

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# How a CSV export writes NULL.
NULL_MARK = "\\N"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TS,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "emptyValue": "", "mode": "FAILFAST"}

_JSON_OPTIONS = {"timestampFormat": _TS, "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8",
                 "ignoreNullFields": "true"}


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to text that starts with a backslash."""
    return df.select(*[
        F.when(F.startswith(c, F.lit("\\")), change(c)).otherwise(c).alias(f.name)
        if isinstance(f.dataType, StringType) else c
        for f in df.schema.fields for c in [F.col(f"`{f.name}`")]])


def escaped(df: DataFrame) -> DataFrame:
    return _text_columns(df, lambda c: F.concat(F.lit("\\"), c))


def unescaped(df: DataFrame) -> DataFrame:
    return _text_columns(df, lambda c: F.substring(c, 2, 2**31 - 1))


def export_table(df: DataFrame, path: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path`` in ``fmt`` (csv, json or parquet); an existing
    folder is an error unless ``mode`` says otherwise."""
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}")
    writer = (escaped(df) if fmt == "csv" else df).write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**_CSV_OPTIONS)
    elif fmt == "json":
        writer = writer.options(**_JSON_OPTIONS)
    writer.save(path)


def read_export(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read an export back with the table's schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**_CSV_READ_OPTIONS)
    elif fmt == "json":
        reader = reader.options(**{**_JSON_OPTIONS, "mode": "FAILFAST"})
    found = reader.load(path)
    return unescaped(found) if fmt == "csv" else found
