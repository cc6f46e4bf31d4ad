"""Phrases against plain counting of every phrase of every length."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from touchline.llm import phrases


def brute(rows, least, first, scale=2_000_000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    found = []
    for lang, count in counts.items():
        long = {g: a for g, a in count.items() if len(g) > 1 and a >= least}
        dropped = {g[i:i + m] for g, a in long.items() for m in range(2, len(g)) for i in range(len(g) - m + 1)
                   if 100 * a >= 80 * long[g[i:i + m]]}
        scored = []
        for g in long.keys() - dropped:
            score, k = min((scale * long[g] // (count[g[:k]] + count[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -long[g], " ".join(g).encode(), count[g[:k]], count[g[k:]]))
        total = sum(a for g, a in count.items() if len(g) == 1)
        found += [(lang, rank, g.decode(), -a, left, right, total, -s)
                  for rank, (s, a, g, left, right) in enumerate(sorted(scored)[:first], 1)]
    return sorted(found)


@pytest.mark.parametrize("bits, chunk", [(26, 2_000_000), (15, 60)])  # the small ones: crowded marks, many chunks
def test_against_plain_counts(spark, monkeypatch, bits, chunk):
    monkeypatch.setattr(phrases, "MARK_BITS", bits)
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    rng = np.random.default_rng(3)
    words = ["New", "york", "a", "b\x1f", "Été", "日本", "c\x00", "the", "of"]
    joins = [" ", " ", " ", " ", "  ", "\t", ", ", "\n", "\r", "."]
    rows = [(["en", "de", None, "und"][i % 4], "".join(w + j for w, j in zip(rng.choice(words, 80), rng.choice(joins, 80))))
            for i in range(60)]
    rows += [("en", None), (None, ""), ("fr", "only once"), ("xx", " . "), rows[0], ("en", "new york city hall " * 3000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, n string, `WORDS` int")
    found = phrases.collocations(docs.repartition(3), least=5, first=40)
    assert sorted(map(tuple, found.collect())) == brute(rows, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0
