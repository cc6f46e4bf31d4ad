"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before it kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import mixing, packing, quality_rules, secret_scan, simhash
from touchline.llm.texts import col, stored
from touchline.llm.tokens import tokenizer_path
from touchline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    numbered = {name: f"column{i}" for i, name in enumerate(docs.columns)}  # no clash with the verdict's names
    rows = docs.select(*[col(name).alias(number) for name, number in numbered.items()])
    judged = quality_rules.judge(rows, rows.columns, text=numbered["text"], with_stats=False)
    return judged.where("kept").select(*[col(number).alias(name) for name, number in numbered.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder."""
    clean = secret_scan.redact(docs, secret_scan.fit_tagger(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop and repeat documents so that the sources reach their target weights."""
    return mixing.mixed_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences of 4096 tokens."""
    return packing.packed_documents(docs, tokenizer_path())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages; each stage's result is
    written to the session's shared folder and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
