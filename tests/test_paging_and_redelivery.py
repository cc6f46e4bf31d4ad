"""Walking all pages, and messages that are delivered twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.operators import browse
from touchline.sources.tables import read_table


def test_walking_all_pages_gives_every_document_once_in_order(spark, odd):
    docs = read_table(spark, odd, "match_documents").orderBy("doc_id").limit(400)
    docs = docs.withColumn("div", F.when(F.crc32("doc_id") % 5 > 0, F.col("div"))).withColumn(
        "match_id", F.when(F.crc32("match_id") % 4 > 0, F.col("match_id"))).persist()
    seen, last = [], None
    while page := browse.next_page(docs, last, 90).collect():
        last = page[-1]
        seen += [r["doc_id"] for r in page]
    assert seen == [r["doc_id"] for r in docs.orderBy(*browse.newest_document_order()).collect()]
    plan = browse.next_page(docs, last, 90)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
