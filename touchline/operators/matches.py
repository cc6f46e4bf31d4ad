"""Row-level match transforms: clean, encode, decode, enrich and project.

Each transform is one projection (plus at most one filter) over its input,
so a chain of them compiles into a single whole-stage-codegen stage with no
shuffle.  They take and return DataFrames and work unchanged on streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    clean_text,
    finite_or_null,
    int_or_null,
    match_id,
    message_key,
    number_text,
    parse_match_date,
    result_flags,
    total_goals,
)
from touchline.schema import (
    COUNT_FIELDS,
    MATCH_COLUMNS,
    ODDS_FIELDS,
    STORED_COLUMNS,
    TEXT_COLUMNS,
    TEXT_FIELDS,
    WIRE_FIELDS,
)


def _field(df: DataFrame, name: str) -> Column:
    """A wire field by name, or a typed NULL when the input lacks it."""
    if name in df.columns:
        return F.col(f"`{name}`")
    return F.lit(None).cast("string")


def _number_stage(name: str) -> str:
    return f"_num_{name.lower()}"


def _finish_numbers(stage: DataFrame, lead: list[str], rest: list[str]) -> DataFrame:
    """Second projection of the two-step number parsing: ``lead`` columns,
    then the 26 match columns in wire order, counts and odds finished from
    their ``_num_`` doubles.  Keeping the regular-expression match in its own
    projection means it runs once per field; Catalyst does not merge two
    projections when that would repeat a costly expression."""
    cols = [F.col(f"`{c}`") for c in lead]
    for name in WIRE_FIELDS:
        low = name.lower()
        if name in COUNT_FIELDS:
            cols.append(int_or_null(F.col(_number_stage(name))).alias(low))
        elif name in ODDS_FIELDS:
            cols.append(finite_or_null(F.col(_number_stage(name))).alias(low))
        else:
            cols.append(F.col(low))
    return stage.select(*cols, *[F.col(f"`{c}`") for c in rest])


def clean_match_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Text match rows (wire names, all text) to typed rows under lower-case names.

    Text fields are stripped of surrounding white space and an absent value
    becomes ``""``; counts become ints truncated toward zero and odds
    doubles, with junk, empty and non-finite text as NULL.  Rows whose
    cleaned home or away team is empty are dropped.  ``keep`` names input
    columns (such as file name and line number) carried in front.
    """
    cols = [F.col(k) for k in keep]
    for name in WIRE_FIELDS:
        src = _field(raw, name)
        if name in TEXT_FIELDS:
            cols.append(clean_text(src).alias(name.lower()))
        else:
            cols.append(number_text(src).alias(_number_stage(name)))
    stage = raw.select(*cols).where((F.col("hometeam") != "") & (F.col("awayteam") != ""))
    return _finish_numbers(stage, list(keep), [])


def encode_messages(matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed match rows to keyed JSON messages (``key``, ``value`` as text).

    The value is a JSON object under the 26 mixed-case wire names; NULL
    numbers are left out and text (never NULL after cleaning) is always
    present.  The key is date, home team and away team joined by ``_``.
    """
    fields = [F.col(c).alias(w) for c, w in zip(MATCH_COLUMNS, WIRE_FIELDS)]
    return matches.select(
        *[F.col(k) for k in keep],
        message_key("date", "hometeam", "awayteam").alias("key"),
        F.to_json(F.struct(*fields)).alias("value"),
    )


def unsent_matches(cleaned: DataFrame, decoded: DataFrame, place: tuple[str, ...]) -> DataFrame:
    """The rows of ``cleaned`` matches that no ``decoded`` message equals in all 26 fields, each once,
    at its first ``place``.

    NULL numbers equal each other and absent text equals "".  Both sides are grouped
    together, so a match that is sent or listed any number of times is one row early on.
    """
    fields = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT_COLUMNS else F.col(f"`{c}`") for c in MATCH_COLUMNS]
    listed = cleaned.select(*fields, F.struct(*place).alias("place"), F.lit(0).alias("sent"))
    held = decoded.select(*fields, F.lit(None).cast(listed.schema["place"].dataType).alias("place"), F.lit(1).alias("sent"))
    found = listed.union(held).groupBy(*[F.col(f"`{c}`") for c in MATCH_COLUMNS]).agg(
        F.min("place").alias("place"), F.max("sent").alias("sent"))
    return found.where("sent = 0").select("place.*", *[F.col(f"`{c}`") for c in MATCH_COLUMNS])


# Text that starts with "{" and ends with "}" (white space aside): the shape
# of one JSON object with nothing after it.
OBJECT_TEXT = r"(?s)^\s*\{.*\}\s*$"


def is_json_object(value_text: Column) -> Column:
    """True when the text is exactly one well-formed JSON object.

    Put in brackets, such a text is a list of one; anything before or after
    the object makes a longer list or none.
    """
    listed = F.from_json(F.concat(F.lit("["), value_text, F.lit("]")), "array<string>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce(value_text.rlike(OBJECT_TEXT) & (F.size(listed) == 1), F.lit(False))


def wire_column(name: str) -> str:
    """Name of the raw text of wire field ``name`` in :func:`parse_values` output."""
    return f"_wire_{name}"


def parse_values(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages with the raw text of the 26 wire fields and ``_is_object``.

    ``json_tuple`` extracts every field in one pass over the value (exact
    field names; a JSON number keeps its text, so ``2`` and ``2.0`` both
    survive; malformed or truncated JSON gives NULL everywhere).  Being a
    generator, it also keeps later filters on decoded fields from being
    copied below it.  ``_is_object`` marks values that are one JSON object.
    """
    text = F.col(value).cast("string")
    names = [wire_column(f) for f in WIRE_FIELDS]
    return messages.select("*", is_json_object(text).alias("_is_object"),
                           F.json_tuple(text, *WIRE_FIELDS).alias(*names))


def decode_parsed(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The 26 typed, lower-case match columns from a frame made by :func:`parse_values`.

    Fields are matched by exact wire name; unknown keys are ignored.  Counts
    accept ``2`` and ``2.0`` alike; a value that is not a JSON object gives
    NULL in every field.  ``keep`` names columns carried in front.
    """
    ok = F.col("_is_object")
    cols = [F.col(k) for k in keep]
    for name in WIRE_FIELDS:
        raw = F.col(wire_column(name))
        if name in TEXT_FIELDS:
            cols.append(F.when(ok, raw).alias(name.lower()))
        else:
            cols.append(F.when(ok, number_text(raw)).alias(_number_stage(name)))
    return _finish_numbers(parsed.select(*cols), list(keep), [])


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                    value: str = "value") -> DataFrame:
    """Message values (JSON bytes) to the 26 typed match columns.

    One row per message; malformed messages are kept as all-NULL rows.
    ``keep`` names envelope columns carried in front.
    """
    return decode_parsed(parse_values(messages, value), keep)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column renamed to its lower-case name."""
    return df.withColumnsRenamed({c: c.lower() for c in df.columns if c != c.lower()})


# Wall-clock zone of the processing time stamped on enriched rows.
PROCESSING_ZONE = "Asia/Ho_Chi_Minh"


def processing_time(clock: Column | None = None, zone: str = PROCESSING_ZONE) -> Column:
    """The clock (the batch's current time by default) moved to ``zone`` wall
    time: a shifted instant, not a zoned time."""
    now = F.current_timestamp() if clock is None else clock
    return F.from_utc_timestamp(now, zone)


def enrich(decoded: DataFrame, clock: Column | None = None,
           zone: str = PROCESSING_ZONE) -> DataFrame:
    """Adds processing time, total goals, result flags and the match id."""
    flags = result_flags("ftr")
    return decoded.select(
        "*",
        processing_time(clock, zone).alias("processing_ts"),
        total_goals("fthg", "ftag").alias("totalgoals"),
        flags["homewinflag"].alias("homewinflag"),
        flags["awaywinflag"].alias("awaywinflag"),
        flags["drawflag"].alias("drawflag"),
        match_id("season", "hometeam", "awayteam", "date").alias("match_id"),
    )


def storage_rows(enriched: DataFrame, keep: tuple[str, ...] = (),
                 written_at: Column | None = None) -> DataFrame:
    """Enriched rows to keyed-table rows; rows with an incomplete key are left out.

    The date text is parsed strictly as ``yyyy-MM-dd``; odds become 32-bit
    floats.  Rows whose date, season or league is NULL are not written.
    """
    stamp = F.current_timestamp() if written_at is None else written_at
    cols = []
    for c in STORED_COLUMNS:
        if c == "date":
            cols.append(parse_match_date(F.col("date")).alias("date"))
        elif c in ("psh", "psd", "psa"):
            cols.append(F.col(c).cast("float").alias(c))
        elif c == "written_at":
            cols.append(stamp.alias("written_at"))
        else:
            cols.append(F.col(f"`{c}`"))
    rows = enriched.select(*[F.col(k) for k in keep], *cols)
    return rows.where(F.col("date").isNotNull() & F.col("season").isNotNull()
                      & F.col("div").isNotNull())


def document_id(*parts: Column | str) -> Column:
    """A 20-character URL-safe document id derived from the message position.

    Derived rather than random, so a retried batch writes the same ids.
    """
    digest = F.base64(F.unhex(F.sha2(F.concat_ws(":", *[
        F.col(p) if isinstance(p, str) else p for p in parts]), 256)))
    return F.translate(F.substring(digest, 1, 20), "+/", "-_")
