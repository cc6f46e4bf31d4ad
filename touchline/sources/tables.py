"""Reading the pipeline's tables from a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` per table.  Reads are lazy and
column-pruned by Catalyst, so a job that needs two columns of a wide table
reads only those two from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the pipeline's tables.
MATCH_CSV_ROWS = "match_csv_rows"
MATCH_MESSAGES = "match_messages"
STORED_MATCHES = "stored_matches"
MATCH_DOCUMENTS = "match_documents"
SHOP_EVENTS = "shop_events"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                mode: str = "errorifexists", order_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back
    with the same schema and column order.  An existing table at ``path`` is
    an error unless ``mode`` says otherwise.

    Folders are named by copies of the ``partition_by`` columns (``by_season``
    for ``season``): a folder name cannot tell empty text from NULL, so the
    columns themselves stay in the files.  ``order_by`` sorts the rows of each file.
    """
    folders = {f"by_{c}": F.col(c) for c in partition_by}
    rows = df.withColumns(folders) if folders else df
    if order_by:
        rows = rows.sortWithinPartitions(*folders, *order_by)
    writer = rows.write.mode(mode)
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])
