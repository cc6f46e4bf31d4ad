"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import stored


def _towards_lowest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Each link (u, v) as (v, lowest of u), without loops and repeats."""
    return (links.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that has a link.

    ``links`` has two bigint columns.  Alternates the large-star and small-star
    steps of Kiveris et al. (2014), which re-link neighbours to the lowest
    node they see until every component is a star; each round is written to
    the shared folder.  Loops, repeated links and both directions are fine;
    links with a NULL end are left out.
    """
    a, b = links.columns
    edges = stored(links.where(f"`{a}` <> `{b}`").select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        wide = stored(_towards_lowest(both.where("v > u"), lowest), "large-star")
        lowest = wide.groupBy("u").agg(F.min("v").alias("low"))
        edges = stored(_towards_lowest(wide, lowest).union(lowest).distinct(), "small-star")
