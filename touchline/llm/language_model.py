"""Scoring documents with language models learned from the corpus.

Two scores per document: one from the counts of all words of the learning
documents, and one from a small self-attention model over subword ids.

Word counts grow with the corpus, so they stay a distributed table.  The most
frequent words, a fixed number of them, travel to every task and cover most of
a text; only the other words of each document are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from touchline.llm import attention
from touchline.llm.texts import SLICE, Compute, col, hashed_sample, map_batches, map_texts, short_batches, stored
from touchline.llm.tokens import cached_tokenizer

LEARN = "__learn"  # whether the models learn from a row
END = b""  # the end of a text counts as a token; no word is empty


def words_of(text: bytes | None) -> list[bytes]:
    """The tokens of a text: its words with A-Z in lower case, then an end."""
    return [*(text or b"").lower().split(), END]


def word_counts(docs: DataFrame, text: str = "text", most: int = 150_000) -> DataFrame:
    """``word`` and ``n`` over all rows of ``docs``.  Tasks count ahead, up to ``most`` words at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                                pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return found
        for b in batches:
            for t in b.column(0).to_pylist():
                counts.update(words_of(t))
                if len(counts) > most:
                    yield flush()
        yield flush()

    found = map_batches(docs.select(col(text).cast("binary")), count, "word binary, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def pair_counts(ids: DataFrame, shape: attention.Shape, frequent: int = 1_000_000) -> attention.PairCounts:
    """How often subword ids occur and follow each other in all texts ``ids``.

    Pairs that are at least one in ``frequent`` are kept apart, so never more than that many."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            texts = [np.frombuffer(t, "<u4") for t in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, attention.count_pairs(texts, shape))), names=["pair", "n"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({part: [np.asarray(b.column(i)).tobytes()] for i, part in enumerate(b.schema.names)})

    found = stored(map_batches(ids, count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")), "id-pairs")
    second = F.col("pair") % shape.vocabulary
    by_id = found.groupBy(F.floor(F.col("pair") / shape.vocabulary).alias("id")).agg(
        F.sum("n").alias("n"), F.sum(F.when(second == shape.end, F.col("n"))).alias("ends"))
    seen = np.zeros(shape.vocabulary, np.int64)
    for r in by_id.collect():
        seen[r["id"]] += r["n"]
        seen[shape.end] += r["ends"] or 0
    kept = map_batches(found.where(F.col("n") * frequent >= int(seen.sum())), joined, "pair binary, n binary").collect()
    codes, counts = (np.frombuffer(b"".join(r[i] for r in kept), np.int64) for i in range(2))
    order = np.argsort(codes)
    return attention.PairCounts(seen, codes[order], counts[order].astype(np.float32))


def read_all(ids: DataFrame, model: attention.LanguageModel, pace: float = 0.002, slices: int = 16) -> None:
    """Let ``model`` learn from all texts ``ids``, each once.

    Every task goes on from the same weights with its own texts.  The changes are
    averaged, weighed by the windows read (parameter mixing; McDonald et al., 2010).
    They are summed in ``slices`` by as many tasks, so that what reaches the driver is
    the size of the model.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model, weights={name: w.copy() for name, w in model.weights.items()})
        trainer, rng, read = attention.Trainer(own), np.random.default_rng(1), 0
        for b in batches:
            for i in range(0, b.num_rows, 64):
                texts = [np.frombuffer(t, "<u4") for t in b.column(0).slice(i, 64).to_pylist()]
                read += trainer.read(texts, rng, pace)
        if read:
            change = np.concatenate([(own.weights[name] - w).ravel() for name, w in model.weights.items()])
            parts = [p.tobytes() for p in np.array_split(change * np.float32(read), slices)]
            yield pa.RecordBatch.from_pydict({"slice": range(slices), "read": [read] * slices, "change": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for b in batches:
            for row in b.to_pylist():
                read, change = sums.get(row["slice"], (0, np.float64(0)))
                sums[row["slice"]] = read + row["read"], change + np.frombuffer(row["change"], "<f4")
        for at, (read, change) in sums.items():
            yield pa.RecordBatch.from_pydict({"slice": [at], "read": [read],
                                              "change": [(change / read).astype("<f4").tobytes()]})

    model, whole = replace(model), model  # without tables that tasks can make themselves
    schema = "slice bigint, read bigint, change binary"
    summed = map_batches(map_batches(ids, learn, schema).repartition(slices, "slice"), add, schema).collect()
    if summed:
        change, at = np.concatenate([np.frombuffer(r["change"], "<f4") for r in sorted(summed)]), 0
        for w in whole.weights.values():
            w += change[at:at + w.size].reshape(w.shape)
            at += w.size


def fit_attention(ids: DataFrame, sample: int = 500, window: int = 1000, steps: int = 400) -> attention.LanguageModel:
    """The attention model, trained on all texts ``ids``, given as packed subword ids.

    It starts from the pair counts of all texts, and from stretches of up to ``window`` ids of
    ``sample`` texts, chosen by their hash; then it reads every text once."""
    length = F.length("ids") / 4
    start = F.floor(F.pmod(F.xxhash64("ids"), F.greatest(length - window, F.lit(1)))).cast("int") * 4 + 1
    parts = hashed_sample(ids, F.col("ids"), sample).select(F.substring("ids", start, F.lit(4 * window))).collect()
    model = attention.train([np.frombuffer(r[0], "<u4") for r in parts], steps=steps,
                            pairs=pair_counts(ids, attention.Shape()))
    read_all(ids, model)
    return model


def with_scores(rows: DataFrame, model: attention.LanguageModel) -> DataFrame:
    """``rows`` with ``score``, the model's log10 probability of the text, in place of its ``ids``."""
    kept = rows.drop("ids")
    model = replace(model)  # without tables that tasks can make themselves

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 64) for b in batches for i in range(0, b.num_rows, 64)):
            found = model.score([np.frombuffer(t, "<u4") for t in part.column(part.num_columns - 1).to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found)], names=schema.names)

    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])
    return map_batches(rows.select(*map(col, kept.columns), "ids"), score, schema)


def score_texts(docs: DataFrame, learn: Column, tokenizer: str, frequent: int = 1_000_000,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both scores for every row of ``docs``, learned from the rows where ``learn`` holds.

    Columns: ``key``, ``n_tokens`` and ``n_known`` (those seen in learning),
    ``train_tokens``, ``base_score`` (sum of log10 of the smoothed frequency of
    each token: half a count is added to each of the known words and to one
    unknown), and ``score``, the attention model's log10 probability.  NULL
    and empty texts are one end token; repeated rows are scored one by one.
    Every task holds the words that are at least one token in ``frequent``, so
    never more than that many.
    """
    with short_batches(docs.sparkSession):
        learned = docs.where(learn)
        counts = stored(word_counts(learned, text), "word-counts")
        sums = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).first()
        tokens, words = sums["n"] or 0, sums["words"]
        whole = float(np.log10(tokens + 0.5 * (words + 1)))
        common = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") * frequent >= tokens).collect()}
        common = {w: float(np.log10(n + 0.5)) - whole for w, n in common.items()}

        def start() -> Compute:
            encoder = cached_tokenizer(tokenizer)

            def base(doc: bytes | None) -> tuple[int, int, float, list[dict], bytes]:
                all_words = words_of(doc)
                logs = list(map(common.get, all_words))
                known = [x for x in logs if x is not None]
                rare = {}
                if len(known) < len(logs):
                    rare = Counter(w for w, x in zip(all_words, logs, strict=True) if x is None)
                return len(logs), len(known), sum(known), [{"word": w, "n": n} for w, n in rare.items()], encoder.encode(doc)
            return lambda texts: list(zip(*map(base, texts), strict=True)) or [[]] * 5

        # Every text is split into words and subwords once; from here on only the ids are read.
        fields = "n_tokens bigint, n_common bigint, common double, rare array<struct<word: binary, n: bigint>>, ids binary"
        read = map_texts(docs.withColumn(LEARN, learn), [key, LEARN], fields, start, text)
        read = stored(read.withColumn("row", F.monotonically_increasing_id()), "text-ids")
        model = fit_attention(read.where(col(LEARN)).select("ids"))
        scored = stored(with_scores(read.drop("rare", LEARN), model), "text-scores")
    rare = read.select("row", F.inline("rare")).join(counts.withColumnRenamed("n", "seen"), "word", "left")
    log = F.log10(F.coalesce("seen", F.lit(0)) + 0.5) - whole
    rest = rare.groupBy("row").agg(F.sum(F.col("n") * log).alias("rest"),
                                   F.sum(F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("n_rest"))
    return scored.join(rest, "row", "left").select(
        col(key), "n_tokens", (F.col("n_common") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score")
