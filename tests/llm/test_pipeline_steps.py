"""Steps that drop and repeat whole documents: rows without ids, clashing columns, files and no files."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import mixing, secret_scan, simhash
from touchline.llm.texts import FILE, ROW, repeated, with_places

WORDS = "the quick brown fox jumps over a lazy dog near our old stone bridge by noon".split()
COLUMNS = "doc_id bigint, text string, source string, kept string, clean_text string, `_metadata` string"


def documents(n, source, ids=True, words=40):
    rng = np.random.default_rng(len(source) + n)
    return [(i if ids else None, " ".join(rng.choice(WORDS, words)) + f" {source}{i}", source, "k", "c", "m") for i in range(n)]


@pytest.fixture(params=["memory", "files"])
def table(spark, scratch, request):
    """Makes a table of rows, held in memory or read from several files."""
    def make(rows):
        docs = spark.createDataFrame(rows, COLUMNS)
        if request.param == "memory":
            return docs
        docs.repartition(3).write.parquet(f"{scratch}/docs")
        return spark.read.parquet(f"{scratch}/docs").where("source <> 'none'")
    return make


def test_rows_are_repeated_where_they_are_read(table):
    rows = documents(300, "a") + documents(5, "none")
    placed = with_places(table(rows))
    copies = placed.where("doc_id % 3 > 0 AND source = 'a'").select(FILE, ROW, (F.col("doc_id") % 3).alias("copies"))
    found = repeated(placed, copies)
    assert found.columns == ["doc_id", "text", "source", "kept", "clean_text", "_metadata"]
    assert Counter(map(tuple, found.collect())) == Counter(r for r in rows[:300] for _ in range(r[0] % 3))
    assert repeated(placed, copies.limit(0)).count() == 0


def test_a_source_without_ids_keeps_its_share(table):
    """Four sources of 300 documents, one of them without any ids."""
    docs = table([r for s in ("a", "b", "c") for r in documents(300, s)] + documents(300, "d", ids=False))
    found = mixing.mixed_copies(docs)
    words = {r["source"]: r["words"] for r in found.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words")).collect()}
    total = 4 * 300 * 41
    for source, weight in zip("abcd", (5, 2, 1, 5)):
        assert abs(words[source] - total * weight / 13) < 200
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
    assert mixing.mixed_copies(docs.limit(0)).count() == 0


def test_survivors_are_found_without_moving_texts(table):
    rows = documents(50, "a", ids=False)
    found = simhash.without_near_duplicates(table(rows + rows[:20]))
    assert sorted(r["text"] for r in found.collect()) == sorted(r[1] for r in rows)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")


def test_other_columns_survive_redaction(spark):
    # The credential is made up for this test.
    docs = spark.createDataFrame([(1, "password = hunter2hunter2", "s", "k", "c", "m"), (2, None, None, "k", "c", "m")], COLUMNS)
    found = secret_scan.redact(docs, secret_scan.fit_tagger(docs)).orderBy("doc_id").collect()
    assert "hunter2" not in found[0]["text"] and found[1]["text"] is None
    assert [(r["kept"], r["clean_text"]) for r in found] == [("k", "c")] * 2


def test_checksum_lists_take_time_in_proportion(monkeypatch):
    """Tagged spans between and over many pattern spans; the checksums are made up for this test."""
    lines = [f"{i:032x}  file{i}.txt" for i in range(100_000)]
    text = "\n".join(lines)
    at = [(i * (len(lines[0]) + 1), i * (len(lines[0]) + 1) + 33 + i % 2, "tagged") for i in (5, 50)] + [(34, 38, "tagged")]
    monkeypatch.setattr(secret_scan, "tagged_spans", lambda raw, text, tagger: [(m, m + 3, "tagged") for m in range(0, len(text), 40)] + at)
    start = time.process_time()
    base, spans = secret_scan.secret_spans(text.encode(), None)
    assert time.process_time() - start < 20 and len(base) == 100_000
    assert (34, 38, "tagged") in spans and not set(at[:2]) & set(spans)
    few = [s for s in spans if s[2] == "tagged" and s[0] < 4000]
    assert few == sorted({t for t in [(m, m + 3, "tagged") for m in range(0, 4000, 40)] + [at[2]]
                          if all(t[1] <= b[0] or b[1] <= t[0] for b in base[:200])})
