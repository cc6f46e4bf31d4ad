"""Dashboard jobs over the append-only match log of a table folder.

Each job reads ``match_documents`` from ``tables_dir`` and returns a lazy
DataFrame; Catalyst prunes the scan to the columns the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import browse, dashboard
from touchline.session import checkpoint_root
from touchline.sources.tables import MATCH_DOCUMENTS, read_table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MATCH_DOCUMENTS)


def match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document, duplicates included."""
    return dashboard.match_count(_docs(spark, tables_dir))


def result_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per full-time result code with readable labels."""
    return dashboard.result_distribution(_docs(spark, tables_dir))


def daily_shots(spark: SparkSession, tables_dir: str, zero_fill: bool = True) -> DataFrame:
    """Shots and shots on target per match date."""
    return dashboard.daily_shots(_docs(spark, tables_dir), zero_fill)


def average_goals(spark: SparkSession, tables_dir: str, zero_fill: bool = True) -> DataFrame:
    """Mean home and away goals."""
    return dashboard.average_goals(_docs(spark, tables_dir), zero_fill)


def average_corners(spark: SparkSession, tables_dir: str, zero_fill: bool = True) -> DataFrame:
    """Mean home and away corners."""
    return dashboard.average_corners(_docs(spark, tables_dir), zero_fill)


def fouls_by_yellows(spark: SparkSession, tables_dir: str, zero_fill: bool = True) -> DataFrame:
    """Mean fouls per home yellow-card count."""
    return dashboard.fouls_by_yellows(_docs(spark, tables_dir), zero_fill)


def fouls_long(spark: SparkSession, tables_dir: str, zero_fill: bool = True) -> DataFrame:
    """Mean fouls per home yellow-card count, in long form."""
    return dashboard.fouls_long(_docs(spark, tables_dir), zero_fill)


def red_card_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total home and away red cards."""
    return dashboard.red_card_totals(_docs(spark, tables_dir))


def daily_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean odds per match date over rows with three valid prices."""
    return dashboard.daily_odds(_docs(spark, tables_dir))


def latest_matches(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """The newest n documents by match date, ranked."""
    return browse.latest_matches(_docs(spark, tables_dir), n)


def paginate_matches(spark: SparkSession, tables_dir: str, n: int = 10000, size: int = 100,
                     page: int = 1) -> DataFrame:
    """One page of the newest-matches view."""
    return browse.paginate_matches(_docs(spark, tables_dir), n, size, page)


def page_summary(spark: SparkSession, tables_dir: str, n: int = 10000, size: int = 100,
                 page: int = 1) -> DataFrame:
    """Totals and bounds of the paged view."""
    return browse.page_summary(_docs(spark, tables_dir), n, size, page)


def dashboard_snapshot(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """The dashboard's analysis frame (newest n documents, zero-filled)."""
    return browse.dashboard_snapshot(_docs(spark, tables_dir), n)


def dashboard_refresh(spark: SparkSession, tables_dir: str, n: int = 10000, size: int = 100,
                      page: int = 1) -> DataFrame:
    """One dashboard refresh: fetch the newest ``n`` documents once, then compute
    every chart frame and the page view from that one fetch.

    The newest-``n`` fetch is checkpointed to the session's checkpoint
    folder, so the source is read once and all frames see the same rows.
    ``n=0`` takes the whole log without copying it: the log's file listing
    is fixed when it is read, so every frame still sees one snapshot.  The
    frames are returned stacked in long form: ``chart``, ``label`` (the
    group, as text), ``measure`` and ``value``.
    """
    docs = _docs(spark, tables_dir)
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    if n == 0:
        raw = docs
        page_rows = browse.paginate_matches(raw, page * size, size, page)
    else:
        checkpoint_root(spark)
        fetched = browse.latest_matches(docs, n).checkpoint(eager=True)
        raw = fetched.drop("rank")
        page_rows = fetched.where((F.col("rank") > (page - 1) * size)
                                  & (F.col("rank") <= page * size))
    frame = browse.dashboard_snapshot(raw, 0)

    def long(chart: str, df: DataFrame, label: str | None, measures: list[str]) -> DataFrame:
        lab = F.col(label).cast("string") if label else F.lit(None).cast("string")
        stacked = df.select(lab.alias("label"), *[F.col(f"`{m}`").cast("double").alias(m)
                                                  for m in measures])
        return stacked.unpivot(["label"], measures, "measure", "value").select(
            F.lit(chart).alias("chart"), "label", "measure", "value")

    fetched_count = raw.agg(F.count(F.lit(1)).alias("fetched"))
    frames = [
        long("summary", total, None, ["total"]),
        long("summary", fetched_count, None, ["fetched"]),
        long("result_distribution", dashboard.result_distribution(raw), "result", ["matches"]),
        long("daily_shots", dashboard.daily_shots(frame, True), "date", ["hs", "as", "hst", "ast"]),
        long("average_goals", dashboard.average_goals(frame, True), "type", ["average"]),
        long("average_corners", dashboard.average_corners(frame, True), "type", ["average"]),
        long("fouls_by_yellows", dashboard.fouls_by_yellows(frame, True), "hy", ["hf", "af"]),
        long("red_card_totals", dashboard.red_card_totals(frame), "type", ["total_count"]),
        long("daily_odds", dashboard.daily_odds(raw), "date", ["psh", "psd", "psa"]),
        long("page", page_rows, "doc_id", ["rank"]),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
