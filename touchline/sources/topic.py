"""The match topic: publishing keyed messages and subscribing to them.

With a broker, the topic is Kafka (``fmt="kafka"``; options such as
``kafka.bootstrap.servers`` are passed through).  Without one, the topic is
a folder of Parquet segment files in the Kafka record layout (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), one ``partition=N`` folder per topic partition, each
file in offset order.  A file stream over that folder replays the topic
from its earliest position, and ``maxFilesPerTrigger`` bounds a micro-batch
the way ``maxOffsetsPerTrigger`` does for Kafka.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schema import ENVELOPE_SCHEMA

DEFAULT_TOPIC = "match-feed"
DEFAULT_PARTITIONS = 6


def is_file(spark: SparkSession, path: str) -> bool:
    """True if there is a single file at ``path``, not a folder."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile()


def to_envelope(messages: DataFrame, topic: str = DEFAULT_TOPIC,
                partitions: int = DEFAULT_PARTITIONS, timestamp: Column | None = None,
                first_offset: int = 0) -> DataFrame:
    """Keyed messages (``key``, ``value``) to topic records.

    The partition is a hash of the key, so every version of a match lands
    in one partition.  Offsets are unique and increase in publishing order from
    ``first_offset``; they are assigned without a shuffle.
    """
    stamp = F.current_timestamp() if timestamp is None else timestamp
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.col("key").cast("binary")), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        stamp.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def next_offset(spark: SparkSession, path: str) -> int:
    """The offset after the highest one in the file-backed topic at ``path``, 0 for a new topic."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return 0
    highest = spark.read.schema(ENVELOPE_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
    return 0 if highest is None else highest + 1


def write_log(records: DataFrame, path: str, segment_rows: int | None = None,
              mode: str = "append") -> None:
    """Write topic records as segment files, each from one topic partition in offset
    order, of at most ``segment_rows`` records if that is given.

    Every task writes its own records; nothing is shuffled.
    """
    writer = (records.select(*[f.name for f in ENVELOPE_SCHEMA.fields])
              .sortWithinPartitions("partition", "offset")
              .write.mode(mode).partitionBy("partition"))
    if segment_rows:
        writer = writer.option("maxRecordsPerFile", segment_rows)
    writer.parquet(path)


def publish(messages: DataFrame, path: str | None = None, topic: str = DEFAULT_TOPIC,
            fmt: str = "parquet", options: Mapping[str, str] | None = None,
            partitions: int = DEFAULT_PARTITIONS, segment_rows: int | None = None) -> None:
    """Publish keyed messages to the topic (Kafka, or a Parquet segment log at ``path``).

    Publishing again continues after the highest offset, so a later version
    of a match always has the higher position.  One publisher at a time may
    write to a file-backed topic.
    """
    if fmt == "kafka":
        (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").option("topic", topic).options(**(options or {})).save())
        return
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    first = next_offset(messages.sparkSession, path)
    write_log(to_envelope(messages, topic, partitions, first_offset=first), path, segment_rows)


def read_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
               options: Mapping[str, str] | None = None, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The whole topic as a batch DataFrame in the record layout."""
    if fmt == "kafka":
        return (spark.read.format("kafka").option("subscribe", topic)
                .option("startingOffsets", "earliest").option("endingOffsets", "latest")
                .options(**(options or {})).load())
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def subscribe(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
              max_per_trigger: int | None = None, segment_rows: int | None = None,
              max_files: int | None = None, min_partitions: int | None = None,
              options: Mapping[str, str] | None = None, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic as a streaming DataFrame, from its earliest position.

    ``max_per_trigger`` caps the records of one micro-batch: exactly for
    Kafka, and through whole segment files of ``segment_rows`` records for a
    file-backed topic, whose files can also be capped directly with
    ``max_files``.  ``min_partitions`` lets Kafka split offset ranges when the
    topic has fewer partitions than the cluster has cores.  Messages that the
    broker has already expired are skipped (``failOnDataLoss=false``).
    ``path`` may also name a single Parquet file holding the whole topic.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", topic)
                  .option("startingOffsets", "earliest").option("failOnDataLoss", "false"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.options(**(options or {})).load()
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_per_trigger:
        if not segment_rows or max_per_trigger < segment_rows:
            raise ValueError("max_per_trigger must be at least the segment size of the log")
        max_files = max_per_trigger // segment_rows
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return _load(spark, reader, path)


def subscribe_each(spark: SparkSession, path: str, max_per_trigger: int, segment_rows: int) -> list[DataFrame]:
    """One stream per topic partition of the file-backed topic at ``path``, in the order of their numbers.

    Each has its own micro-batches of at most ``max_per_trigger`` records, so that queries
    over them work through a long backlog side by side.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    numbers = [s.getPath().getName().removeprefix("partition=") for s in found if s.isDirectory()]
    # Records without a partition are in a folder whose name is no number.
    return [subscribe(spark, f"{path.rstrip('/')}/partition={n}", max_per_trigger=max_per_trigger, segment_rows=segment_rows)
            .withColumn("partition", F.lit(int(n) if n.isdecimal() else None).cast("int"))
            for n in sorted(numbers, key=lambda n: (not n.isdecimal(), len(n), n))]


def subscribe_file(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Any Parquet table (a folder, or one file) as a file stream with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return _load(spark, reader, path)


def _load(spark: SparkSession, reader, path: str) -> DataFrame:
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
