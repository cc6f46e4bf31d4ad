"""A trained quality score for documents.

Random Fourier features approximate a Gaussian kernel over a few statistics
of each text (Rahimi and Recht, 2007).  Ridge regression on these features is
fitted from normal equations that every task sums over its own labelled rows;
isotonic regression on labelled rows kept apart turns the ridge output into a
probability.  Only the summed matrices and a histogram reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text_stats import TextStats
from touchline.llm.texts import Compute, col, map_batches, map_texts, stored

FEATURES = "features"


def describe(text: bytes | None) -> list[float]:
    """The statistics that the score looks at: sizes on a log scale, and shares."""
    t = TextStats(text)
    words, chars = max(t.n_words, 1), max(t.word_chars, 1)
    return [np.log1p(t.n_words), t.word_chars / words, min(t.n_symbols / words, 3.0),
            min(t.n_exclamations / words, 3.0), t.n_upper / max(t.n_letters, 1),
            t.n_letters / chars, t.n_digits / chars, t.n_distinct / words,
            t.n_stutters / words, t.n_repeat_words / words,
            t.n_dup_lines / max(len(t.lines), 1), np.log1p(t.n_words / max(len(t.lines), 1))]


WIDTH = len(describe(b""))


def with_features(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` plus the array of text statistics."""
    def start() -> Compute:
        return lambda texts: [[describe(t) for t in texts]]
    return map_texts(docs, keep, f"{FEATURES} array<double>", start, text)


@dataclass
class Model:
    """Everything that scoring needs; a few hundred kilobytes at most."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # ridge outputs, rising, and ...
    probability: np.ndarray  # ... the calibrated probability at each

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant and the statistics."""
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.ones((len(z), 1)), z,
                          np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)])

    def ridge(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(x), self.raw, self.probability)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence in weighted least squares (pool adjacent violators)."""
    blocks: list[list[float]] = []  # mean, weight, length
    for v, w in zip(values, weights, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, wa, na), (b, wb, nb) = blocks[-2:]
            blocks[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column whose lists all have ``width`` values, as a matrix."""
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def fit(labelled: DataFrame, label: str, calibration: Column, kernel_features: int = 192,
        width: float = 3.0, penalty: float = 1e-3, tasks: int = 32, bins: int = 1000,
        seed: int = 7) -> Model:
    """Fit a :class:`Model` on all rows of ``labelled`` (features and a 0/1 ``label``).

    Rows where ``calibration`` holds fit the isotonic step, the others the
    ridge weights.  ``width`` is the width of the Gaussian kernel in standard
    deviations, ``tasks`` bounds the number of partial sums sent to the
    driver, ``bins`` the histogram behind the calibration.  Rows with a NULL
    label are left out.  Without any label every score is 0.5.
    """
    rows = labelled.where(col(label).isNotNull()).select(
        FEATURES, col(label).cast("double").alias("label"), calibration.alias("held"))
    moments = rows.agg(F.avg("label").alias("label"),
                       *[F.avg(F.col(FEATURES)[i]).alias(f"m{i}") for i in range(WIDTH)],
                       *[F.stddev_pop(F.col(FEATURES)[i]).alias(f"s{i}") for i in range(WIDTH)]).first()
    prior = moments["label"] if moments["label"] is not None else 0.5
    rng = np.random.default_rng(seed)
    size = 1 + WIDTH + kernel_features
    model = Model(np.array([moments[f"m{i}"] or 0.0 for i in range(WIDTH)]),
                  np.maximum([moments[f"s{i}"] or 0.0 for i in range(WIDTH)], 1e-6),
                  rng.normal(0, 1 / width, (WIDTH, kernel_features)),
                  rng.uniform(0, 2 * np.pi, kernel_features), np.zeros(size),
                  np.array([0.0]), np.array([prior]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for b in batches:
            phi = model.expand(matrix(b.column(0), WIDTH))
            total += phi.T @ np.column_stack([phi, np.asarray(b.column(1)) - prior])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    fitted = rows.where(~F.col("held")).select(FEATURES, "label").repartition(tasks)
    partial = map_batches(fitted, sums, "sums binary").collect()
    total = sum((np.frombuffer(r["sums"]).reshape(size, size + 1) for r in partial),
                np.zeros((size, size + 1)))
    ridge = penalty * max(total[0, 0], 1.0) * np.eye(size)
    model.weights = np.linalg.solve(total[:, :size] + ridge, total[:, size])

    # Ridge outputs are near label - prior, so one fixed grid covers them.
    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = np.clip(model.ridge(matrix(b.column(0), WIDTH)), -1.5, 1.5)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.rint((raw + 1.5) / 3 * bins).astype("int32")), b.column(1)],
                names=["bin", "label"])

    held = rows.where("held").select(FEATURES, "label")
    histogram = (map_batches(held, binned, "bin int, label double").groupBy("bin")
                 .agg(F.avg("label").alias("mean"), F.count("label").alias("n")).orderBy("bin").collect())
    if histogram:
        model.raw = np.array([r["bin"] for r in histogram]) / bins * 3 - 1.5
        steps = isotonic(np.array([r["mean"] for r in histogram]), np.array([r["n"] for r in histogram]))
        # A slight slope keeps the order of documents within a step.
        model.probability = 0.99 * steps + 0.01 * (model.raw + 1.5) / 3
    return model


def score(described: DataFrame, keep: list[str], model: Model) -> DataFrame:
    """Columns ``keep`` of ``described`` plus ``score``, the probability of label 1."""
    source = described.select(*[col(c) for c in keep], FEATURES)
    schema = source.drop(FEATURES).schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = model.score(matrix(b.column(b.num_columns - 1), WIDTH))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(values)], names=schema.names)
    return map_batches(source, run, schema)


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality",
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: label 1 likelier) for every row of ``docs``.

    Labels are learned only where ``learn`` (over ``key``) holds; a fifth of
    those rows, chosen by id, calibrates the score.  NULL and empty texts are
    scored like any other, repeated rows get one row each, an id with several
    labels counts once per label, and only ``key`` and the text of ``docs``
    are read.
    """
    described = stored(with_features(docs, [key], text), "text-statistics")
    labelled = (described.where(learn).join(labels.select(col(key), col(label)), key)
                .select(key, FEATURES, col(label)))
    model = fit(labelled, label, F.pmod(F.xxhash64(col(key)), F.lit(5)) == 0)
    return score(described, [key], model)
