"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm.hard_negatives import Block, mine

ROWS = "vec_id bigint, label int, embedding array<double>, v string, `ANCHOR` int"


def brute(rows, is_anchor, positives=5, negatives=10, scale=256):
    good = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in good:
        if is_anchor(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in good
                            if j != i and len(w) == len(v))
            for p, j, _ in [s for s in scored if s[2] == label][:positives]:
                near = [(n, m) for n, m, other in scored if other != label and -30 * p <= -100 * n <= -90 * p]
                found += [(i, j, rank, m, -p, -n) for rank, (n, m) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [256, 2 ** 26])  # the second one needs more than doubles hold exactly
def test_against_all_pairs(spark, scale):
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(3)), (rng.normal(size=9) + 1).round(2 if i % 3 else 0).tolist()) for i in range(300)]
    rows += [(301, None, [1.0] * 9), (302, 1, None), (303, 1, [1.0, None] + [1.0] * 7), (304, 1, [math.nan] * 9), (300, 1, []),
             (None, 1, [1.0] * 9), (305, 1, [math.inf] * 9), (310, 2, [1.0, 2.0]), (320, 2, [1.0, 2.0]), (330, 0, [1.0, 1.0])]
    rows += [(400 + i, i % 3, [1.0] * 9) for i in range(40)] + [rows[7], rows[10]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    found = mine(table, F.col("id") % 10 == 0, scale=scale, block=100, group=20)
    assert sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                          "negative_score").collect())) == brute(rows, lambda i: i % 10 == 0, scale=scale)
    assert mine(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_scan_drops_rows_early():
    rng = np.random.default_rng(2)
    columns = rng.integers(-99, 99, (40, 500)).astype(float)
    held = Block(columns, np.arange(500)[::-1], np.zeros(500))
    anchor = rng.integers(-99, 99, 40).astype(float)
    scores = anchor @ columns
    windows = [(-np.inf, np.inf), (1000.0, 9000.0), (10.0, 5.0)]
    for (low, high), found in zip(windows, held.first(anchor, np.arange(500), windows, 7)):
        order = sorted((-s, i) for s, i in zip(scores, held.ids) if low <= s <= high)
        assert found == [(int(-s), i) for s, i in order[:7]]
