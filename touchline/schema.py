"""Field lists and schemas of the match pipeline.

A match travels as a CSV line (all text), as a JSON message under the
mixed-case wire names, as an enriched row (lower-case names plus derived
columns), as a row of the keyed match table and as a document of the
append-only match log.  Every schema used by the jobs is declared here so
that no job infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 wire fields of a match, in message order.
WIRE_FIELDS = [
    "Season", "Div", "Date", "HomeTeam", "AwayTeam",
    "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR",
    "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
    "PSH", "PSD", "PSA",
]

# Text fields: season, league code, date as sent, teams, results.
TEXT_FIELDS = ["Season", "Div", "Date", "HomeTeam", "AwayTeam", "FTR", "HTR"]

# The 16 count fields: goals, shots, shots on target, fouls, corners, cards.
COUNT_FIELDS = [
    "FTHG", "FTAG", "HTHG", "HTAG",
    "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
]

# Decimal bookmaker odds for home win, draw and away win.
ODDS_FIELDS = ["PSH", "PSD", "PSA"]

MATCH_COLUMNS = [f.lower() for f in WIRE_FIELDS]
COUNT_COLUMNS = [f.lower() for f in COUNT_FIELDS]
ODDS_COLUMNS = [f.lower() for f in ODDS_FIELDS]
TEXT_COLUMNS = [f.lower() for f in TEXT_FIELDS]

# Columns added by enrichment, in order.
DERIVED_COLUMNS = [
    "processing_ts", "totalgoals", "homewinflag", "awaywinflag", "drawflag", "match_id",
]
ENRICHED_COLUMNS = MATCH_COLUMNS + DERIVED_COLUMNS

# Key of the keyed match table.
MATCH_KEY = ["season", "div", "date", "match_id"]


def _wire_type(name: str) -> T.DataType:
    if name in COUNT_FIELDS:
        return T.IntegerType()
    if name in ODDS_FIELDS:
        return T.DoubleType()
    return T.StringType()


# The typed match record under the wire names.
WIRE_SCHEMA = T.StructType([T.StructField(f, _wire_type(f)) for f in WIRE_FIELDS])

# Typed match columns under lower-case names.
MATCH_SCHEMA = T.StructType(
    [T.StructField(f.lower(), _wire_type(f)) for f in WIRE_FIELDS]
)


def _stored_field(name: str) -> T.StructField:
    if name == "date":
        return T.StructField(name, T.DateType())
    if name == "written_at":
        return T.StructField(name, T.TimestampType())
    if name == "match_id":
        return T.StructField(name, T.StringType())
    if name in ODDS_COLUMNS:
        return T.StructField(name, T.FloatType())
    return T.StructField(name, MATCH_SCHEMA[name].dataType)


# Columns of the keyed match table: key first, then the match fields.
STORED_COLUMNS = MATCH_KEY + [
    c for c in MATCH_COLUMNS if c not in ("season", "div", "date")
] + ["written_at"]

STORED_SCHEMA = T.StructType([_stored_field(c) for c in STORED_COLUMNS])

# Columns of the append-only match log (document id first).
DOCUMENT_COLUMNS = ["doc_id"] + ENRICHED_COLUMNS

DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType())]
    + list(MATCH_SCHEMA.fields)
    + [
        T.StructField("processing_ts", T.TimestampType()),
        T.StructField("totalgoals", T.IntegerType()),
        T.StructField("homewinflag", T.IntegerType()),
        T.StructField("awaywinflag", T.IntegerType()),
        T.StructField("drawflag", T.IntegerType()),
        T.StructField("match_id", T.StringType()),
    ]
)

# The message-source envelope (the Kafka record layout).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Raw match CSV rows as parsed text, with file name and line number.
CSV_ROW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in WIRE_FIELDS]
    + [T.StructField("Referee", T.StringType()), T.StructField("Notes", T.StringType())]
)

# Shop click-stream events.
SHOP_EVENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
