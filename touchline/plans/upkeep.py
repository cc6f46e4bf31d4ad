"""Upkeep and quality jobs over the stores and inputs of a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import match_id, parse_match_date
from touchline.operators import maintenance, quality, repair
from touchline.operators.matches import decode_messages
from touchline.plans.ingest import upsert_messages
from touchline.schema import MATCH_KEY, STORED_COLUMNS
from touchline.session import work_dir
from touchline.sources import keyed
from touchline.sources.tables import (
    MATCH_CSV_ROWS,
    MATCH_DOCUMENTS,
    MATCH_MESSAGES,
    STORED_MATCHES,
    read_table,
    write_table,
)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match topic table."""
    return read_table(spark, tables_dir, MATCH_MESSAGES)


def _csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw CSV rows."""
    return read_table(spark, tables_dir, MATCH_CSV_ROWS)


def dedupe_match_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document log collapsed to its latest version per match key."""
    return maintenance.dedupe_match_log(read_table(spark, tables_dir, MATCH_DOCUMENTS))


def reconcile_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and scores of the document log set against the keyed table."""
    return maintenance.reconcile_sinks(read_table(spark, tables_dir, MATCH_DOCUMENTS),
                                       read_table(spark, tables_dir, STORED_MATCHES))


def keyed_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages keyed as the keyed table keys them (date parsed strictly)."""
    decoded = decode_messages(messages)
    return decoded.select(
        "partition", "offset", "season", "div",
        parse_match_date("date").alias("date"),
        match_id("season", "hometeam", "awayteam", "date").alias("match_id"),
        "fthg", "ftag")


def score_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose full-time score changed between versions on the topic."""
    return maintenance.score_corrections(keyed_messages(_messages(spark, tables_dir)))


def id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids stored under more than one key."""
    return maintenance.id_collisions(read_table(spark, tables_dir, STORED_MATCHES))


def expire_keyed_matches(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = maintenance.DEFAULT_AS_OF,
                         ttl_seconds: int = maintenance.ONE_YEAR_SECONDS,
                         target: str | None = None) -> DataFrame:
    """Apply the keyed table's retention: write the rows written within
    ``ttl_seconds`` of ``as_of`` as the new table version and return it."""
    kept = maintenance.expire_rows(read_table(spark, tables_dir, STORED_MATCHES), as_of, ttl_seconds)
    return write_table(kept, target or work_dir(spark, "retained-matches"))


def validate_match_messages(spark: SparkSession, tables_dir: str,
                            target: str | None = None) -> DataFrame:
    """Each message with the required-field checks it fails.

    Every message is parsed and tagged once and written to one table
    partitioned by ``valid``: ``<target>/checked/valid=false`` is the
    quarantine of rejected messages with their failed checks, and
    ``valid=true`` holds the messages passed on.  The tags are read back
    from that table.
    """
    root = target or work_dir(spark, "validated-messages")
    messages = _messages(spark, tables_dir)
    tagged = quality.tag_messages(messages).withColumn("checked_at", F.current_timestamp())
    tagged.write.partitionBy("valid").parquet(f"{root}/checked")
    back = spark.read.schema(tagged.schema).parquet(f"{root}/checked")
    return back.select("partition", "offset", "failed", "valid")


def topic_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, malformed messages, replays and distinct keys per hour of arrival."""
    return quality.topic_arrival_profile(_messages(spark, tables_dir))


def csv_file_audit(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validation report per match CSV file; rejected lines are written with
    their reasons to the quarantine table at ``quarantine``."""
    raw = _csv_rows(spark, tables_dir)
    write_quarantine(quality.csv_rejects(raw), quarantine or work_dir(spark, "csv-quarantine"))
    return quality.csv_file_audit(raw)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rejected rows with their reasons to a quarantine table; an existing
    table at ``path`` is an error unless ``mode`` says to append."""
    rejects.write.mode(mode).parquet(path)


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected CSV lines with their reasons."""
    return quality.csv_rejects(_csv_rows(spark, tables_dir))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with their failed checks."""
    _, rejected = quality.split_valid(_messages(spark, tables_dir))
    return rejected.select("topic", "partition", "offset", "key", "value", "failed",
                           F.current_timestamp().alias("quarantined_at"))


def compact_keyed_table(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime = maintenance.DEFAULT_AS_OF,
                        ttl_seconds: int = maintenance.ONE_YEAR_SECONDS,
                        target: str | None = None) -> DataFrame:
    """Merge the topic into the keyed table, then fold the write batches into
    a new base snapshot with the retention applied; report per league season.

    The snapshot is written one folder per season and clustered by league
    and date inside it, so later reads of a season or a date range skip the
    rest.  The report holds, per (season, div): ``rows`` kept in the
    snapshot, ``replaced`` (rows the topic wrote, kept) and ``expired``
    (rows the retention removed).
    """
    root = target or work_dir(spark, "compacted-matches")
    table = upsert_messages(spark, _messages(spark, tables_dir),
                            read_table(spark, tables_dir, STORED_MATCHES), f"{root}/batches")
    touched = keyed.changed_rows(spark, f"{root}/batches", MATCH_KEY, STORED_COLUMNS).select(
        *MATCH_KEY, F.lit(True).alias("_touched"))
    kept = maintenance.expire_rows(table, as_of, ttl_seconds)
    (kept.hint("rebalance", "season").sortWithinPartitions("season", "div", "date")
     .write.partitionBy("season").parquet(f"{root}/snapshot"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    alive = F.col("written_at") > F.lit(as_of - dt.timedelta(seconds=ttl_seconds))
    marked = table.join(touched, MATCH_KEY, "left")
    return (marked.groupBy("season", "div")
            .agg(F.count_if(alive).alias("rows"),
                 F.count_if(alive & F.col("_touched").isNotNull()).alias("replaced"),
                 F.count_if(~alive).alias("expired")))


def restore_match_store(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Restore the lost keyed match table from its last backup and the document log.

    The restored table is written to ``target``, one folder per season, and
    checked: a key that repeats is an error.
    """
    restored = write_table(
        maintenance.restore_matches(read_table(spark, tables_dir, STORED_MATCHES),
                                    read_table(spark, tables_dir, MATCH_DOCUMENTS)),
        target or work_dir(spark, "restored-matches"), ("season",))
    repeated = restored.groupBy(*MATCH_KEY).count().where("count > 1").first()
    if repeated is not None:
        raise ValueError(f"the restored table repeats the key {repeated}")
    return restored


def repair_misfiled_matches(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the keyed table with every match under the league that its teams play in, and return it."""
    repaired = repair.repair_misfiled(read_table(spark, tables_dir, STORED_MATCHES))
    return write_table(repaired, target or work_dir(spark, "repaired-matches"), partition_by=("season",))


def recover_old_seasons(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add the old matches that lack a season or write dates day first to the keyed table at ``target``
    (over the stored matches), and return those that were added; a second run adds nothing."""
    table, held = target or work_dir(spark, "recovered-seasons"), read_table(spark, tables_dir, STORED_MATCHES)
    version, batch = ["source_file", "line_no"], 0
    if keyed.has_batches(spark, table):
        batch = spark.read.parquet(table).agg(F.max("batch_id")).first()[0] + 1
        held = keyed.read_keyed(spark, table, held, MATCH_KEY, STORED_COLUMNS)
    found = repair.recovered_matches(_csv_rows(spark, tables_dir), held)
    found = write_table(found, work_dir(spark, "recovered-rows"))  # listed before the table grows
    if not found.isEmpty():
        keyed.write_batch(found, table, batch, MATCH_KEY, version)
    return found.drop("source_file", "line_no", "written_at")
