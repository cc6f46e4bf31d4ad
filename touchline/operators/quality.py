"""Input quality checks: message validation, topic arrival profile and CSV audit.

Each check tags rows with reasons rather than dropping them, so rejects can
be counted, kept apart in a quarantine table and replayed once fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    finite_or_null,
    is_blank,
    number_text,
    parse_match_date,
    strip_text,
)
from touchline.operators.matches import is_json_object, parse_values, wire_column
from touchline.schema import COUNT_FIELDS, ODDS_FIELDS, WIRE_FIELDS

_MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("bigint"))


def message_failures(parsed: DataFrame) -> Column:
    """The checks a parsed message fails, in order: corrupt, blank_team, bad_date.

    A message that is not a JSON object fails only ``corrupt``.
    """
    blank_team = is_blank(F.col(wire_column("HomeTeam"))) | is_blank(F.col(wire_column("AwayTeam")))
    bad_date = parse_match_date(F.col(wire_column("Date"))).isNull()
    checks = F.array_compact(F.array(
        F.when(blank_team, F.lit("blank_team")),
        F.when(bad_date, F.lit("bad_date"))))
    return F.when(F.col("_is_object"), checks).otherwise(F.array(F.lit("corrupt")))


def tag_messages(messages: DataFrame) -> DataFrame:
    """Messages with their failed checks (``failed``) and ``valid`` flag."""
    parsed = parse_values(messages)
    tagged = parsed.select(*messages.columns, message_failures(parsed).alias("failed"))
    return tagged.withColumn("valid", F.size("failed") == 0)


def split_valid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages split into (valid, rejected); rejects carry their failed checks."""
    parsed = parse_values(messages)
    tagged = parsed.select(*messages.columns, message_failures(parsed).alias("failed"))
    return (tagged.where(F.size("failed") == 0).drop("failed"),
            tagged.where(F.size("failed") > 0))


def topic_arrival_profile(messages: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, malformed messages, replays of keys
    already sent in the partition, and distinct keys.

    Replays are counted without joining messages back to their first
    occurrence: the first message of each (partition, key) is found by one
    aggregate, and replays are the hour's messages minus its first
    occurrences.  Every step is an additive aggregate, so a much-replayed
    key is combined map-side.
    """
    rows = messages.select("key", "partition", "offset", utc_hour("timestamp").alias("hour"),
                           (~is_json_object(F.col("value").cast("string"))).alias("bad"))
    per_hour = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("bad").alias("malformed"),
        F.count_distinct("key").alias("distinct_keys"))
    firsts = (rows.groupBy("partition", "key")
              .agg(F.min_by("hour", "offset").alias("hour"))
              .groupBy("hour").agg(F.count(F.lit(1)).alias("firsts")))
    return (per_hour.join(firsts, "hour", "left")
            .select("hour", "messages", "malformed",
                    (F.col("messages") - F.coalesce(F.col("firsts"), F.lit(0))).alias("replays"),
                    "distinct_keys")
            .orderBy("hour"))


# Wire fields after AwayTeam: absent on a line that ends early.
_TAIL_FIELDS = WIRE_FIELDS[WIRE_FIELDS.index("AwayTeam") + 1:]


def csv_line_checks(raw: DataFrame) -> DataFrame:
    """Raw CSV rows with one boolean column per audit check."""
    numeric = COUNT_FIELDS + ODDS_FIELDS
    # A generator keeps later filters from being copied below it with all their number parsing.
    numbers = F.struct(*[number_text(F.col(f"`{n}`")).alias(f"_num_{n}") for n in numeric])
    parsed = raw.select("*", F.inline(F.array(numbers)))
    kept = ~is_blank("HomeTeam") & ~is_blank("AwayTeam")
    bad_date = parse_match_date(strip_text("Date")).isNull()
    bad_number = F.lit(False)
    for name in numeric:
        bad_number = bad_number | (F.col(f"`{name}`").isNotNull()
                                   & finite_or_null(F.col(f"_num_{name}")).isNull())
    short = F.lit(True)
    for name in _TAIL_FIELDS:
        short = short & F.col(f"`{name}`").isNull()
    return parsed.select(
        *raw.columns,
        kept.alias("_kept"),
        (kept & bad_date).alias("_bad_date"),
        (kept & bad_number).alias("_bad_number"),
        short.alias("_short_line"),
        F.col("Season").isNull().alias("_no_season"))


def csv_file_audit(raw: DataFrame) -> DataFrame:
    """Per source file: lines read, lines kept, and counts of each kind of bad field."""
    checked = csv_line_checks(raw)
    return (checked.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if("_kept").alias("kept"),
                 F.count_if(~F.col("_kept")).alias("blank_team"),
                 F.count_if("_bad_date").alias("bad_date"),
                 F.count_if("_bad_number").alias("bad_number"),
                 F.count_if("_short_line").alias("short_line"),
                 F.count_if("_no_season").alias("no_season"))
            .orderBy("source_file"))


def csv_rejects(raw: DataFrame) -> DataFrame:
    """CSV lines that fail any check, with the list of reasons."""
    checked = csv_line_checks(raw)
    reasons = F.array_compact(F.array(
        F.when(~F.col("_kept"), F.lit("blank_team")),
        F.when(F.col("_bad_date"), F.lit("bad_date")),
        F.when(F.col("_bad_number"), F.lit("bad_number")),
        F.when(F.col("_short_line"), F.lit("short_line")),
        F.when(F.col("_no_season"), F.lit("no_season"))))
    out = checked.withColumn("reasons", reasons)
    return (out.where(F.size("reasons") > 0)
            .drop("_kept", "_bad_date", "_bad_number", "_short_line", "_no_season"))
