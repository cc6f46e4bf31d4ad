"""Mixing sources to target weights within a token budget.

Every source gets a target number of words.  Whole passes over the source come
first; what is left of the target is filled by weighted sampling without
replacement (Efraimidis and Spirakis, 2006): each document draws an
exponential key divided by its weight, documents are taken in order of their
keys, and a running sum of sizes cuts the order at the budget.

The order is cut without sorting a whole source in one place: sizes are summed
per source and key range, which shows the one range that the budget ends in,
and only the documents of that range are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.texts import FILE, ROW, col, repeated, stored, with_places

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "#*$%&|<>!"


def word_count(text: Column) -> Column:
    """Words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def symbol_weight(text: Column) -> Column:
    """A quality weight from 0.05 to 1 that falls as symbols fill the text."""
    size = F.length(text)
    share = (size - F.length(F.translate(text, SYMBOL, ""))) / F.greatest(size, F.lit(1))
    return F.coalesce(F.greatest(1 - 5 * share, F.lit(0.05)), F.lit(0.05))


def repeating_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by code point of the source, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))


def targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` with a ``target`` each: shares of all words by weight, up to ``most``
    times the source's words; what exceeds that is shared again among the others.

    There is one level at which ``least(most * words, level * weight)`` adds
    up to all words.  Sources reach their limit in order of limit per weight,
    so running sums in that order find the level in one pass.
    """
    cap = F.lit(most) * F.col("words")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("words").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # The level if this source were the first below its limit: it rises up to the true one, then falls.
    level = sources.withColumn("level", left / weight).withColumn("level", F.max("level").over(everything))
    return level.withColumn("target", F.least(cap, F.col("level") * F.col("weight"))).drop("level")


def sizes(docs: DataFrame, weight: Column, key: str = "doc_id", source: str = "source",
          text: str = "text", seed: int = 11, row: Column | None = None) -> DataFrame:
    """One slim row per document: id, source, words, its place in the sampling order, and ``row``, which
    tells rows apart that share a key.  Rows without one are drawn by their text and ``row``."""
    row = F.monotonically_increasing_id() if row is None else row
    drawn = F.when(col(key).isNull(), F.xxhash64(F.lit(seed), col(text), row)).otherwise(F.xxhash64(F.lit(seed), col(key)))
    uniform = (F.pmod(drawn, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.select(col(key).alias("id"), col(source).alias("source"), word_count(col(text)).alias("size"),
                       (-F.log(uniform) / weight).alias("draw"), row.alias("row"))


def mix(sized: DataFrame, wanted: DataFrame, range_rows: int = 5_000) -> DataFrame:
    """``sized`` rows with what the mix takes of each.

    ``wanted`` has ``source``, ``docs``, ``words`` and ``target`` per source.
    Added are ``source_size``, ``target`` and ``taken``, the words taken of the
    document with repeats counted: its size times the whole passes over the
    source, once more if sampled, and a part of the document in which the
    budget ends.  A source without words has nothing to take.
    """
    same = sized["source"].eqNullSafe(F.col("wanted.source"))
    passes = F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0)
    wanted = wanted.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("words")).cast("bigint"))
    rows = sized.join(wanted.alias("wanted"), same).drop(F.col("wanted.source"))
    # Ranges of the key with about equally many documents each: 1 - exp(-draw) is near uniform.
    part = F.floor((1 - F.exp(-F.col("draw"))) * F.ceil(F.col("docs") / range_rows)).alias("part")
    rows = rows.withColumn("part", part)
    ranges = rows.groupBy("source", "part").agg(F.sum("size").alias("size"), F.max("rest").alias("rest"))
    in_source = Window.partitionBy("source").orderBy("part")
    ranges = ranges.withColumn("before", F.sum("size").over(in_source) - F.col("size"))
    last = ranges.where("before < rest AND rest <= before + size").select(
        F.col("source").alias("at"), "part", "before")
    order = F.struct("draw", "id", "size", "row")
    running = F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col("size")
    cut = (rows.join(last, rows["source"].eqNullSafe(last["at"]) & (rows["part"] == last["part"]))
           .select("source", "size", order.alias("cut"), "rest", (F.col("before") + running).alias("reached"))
           .where("reached < rest AND rest <= reached + size")
           .select(F.col("source").alias("at"), "cut", (F.col("rest") - F.col("reached")).alias("piece")))
    sampled = (F.when(order < F.col("cut"), F.col("size")).when(order == F.col("cut"), F.col("piece"))
               .otherwise(0))
    return (rows.join(cut, rows["source"].eqNullSafe(cut["at"]), "left")
            .select("id", "source", "size", "row", F.col("words").alias("source_size"), "target",
                    (F.col("passes") * F.col("size") + sampled).cast("bigint").alias("taken")))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0,
                  key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for every row of ``docs``.

    Sources weigh ``weights`` in turn and share as many words as the corpus
    has; none is asked for more than ``most`` times its own words.  NULL is a
    source like any other; NULL and empty texts have size 0 and are taken 0
    times; repeated rows are drawn one by one.
    """
    return mix_sized(sizes(docs, symbol_weight(col(text)), key, source, text), weights, most)


def mix_sized(rows: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """The mix of the documents behind ``rows`` (from ``sizes``)."""
    sized = stored(rows, "document-sizes")
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words"))
    return mix(sized, stored(targets(repeating_weights(totals, weights), most), "mix-targets"))


def mixed_copies(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                 weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its words are taken,
    rounded to whole documents, so that no text is cut.  Rows count one by one,
    whether they share a key or have none.  An empty table gives an empty one;
    other columns stay as they are."""
    rows = with_places(docs)
    taken = mix_sized(sizes(rows, symbol_weight(col(text)), key, source, text, row=F.struct(FILE, ROW)), weights, most)
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return repeated(rows, taken.select("row.*", copies.alias("copies")).where("copies > 0"))
