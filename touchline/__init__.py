"""touchline: football match and shop-event analytics on Apache Spark.

Batch and Structured Streaming jobs that clean raw match files, encode and
decode match messages, keep a replay-safe keyed match table and an
append-only match log, and compute result, shooting, discipline, odds,
team, season and shop statistics.  Everything is expressed with Spark's
DataFrame API so that Catalyst and the adaptive planner choose the
physical plan.
"""

__version__ = "0.1.0"
