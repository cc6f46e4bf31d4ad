"""Training-data jobs over a table folder: each applies one operator to a whole table.

Every job has the signature ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    chat_format,
    hard_negatives,
    language_model,
    main_text,
    mixing,
    packing,
    phrases,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    vector_search,
)
from touchline.llm.texts import fold_of
from touchline.llm.tokens import tokenizer_path
from touchline.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule-based quality verdict on every document, with the counts behind it."""
    return quality_rules.judge(read_table(spark, tables_dir, DOCUMENTS), ["doc_id"])


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trained quality score for every document; a fifth of the labels is held out."""
    held_out = fold_of(F.col("doc_id"), 5) == 0
    scored = quality_classifier.quality_scores(
        read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, LABELS), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of 3-word shingles within 2 bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, DOCUMENTS))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighed 5, 2, 1 in turn, takes of each document."""
    taken = mixing.mix_documents(read_table(spark, tables_dir, DOCUMENTS))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, DOCUMENTS), tokenizer_path())


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document: counts by pattern, and the places of all that were found."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    found = secret_scan.scan(docs, secret_scan.fit_tagger(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, secret_scan.KINDS[:3]),
                        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two language-model scores of every document; a fifth of the documents is held out of learning."""
    held_out = fold_of(F.col("doc_id"), 5) == 1
    found = language_model.score_texts(read_table(spark, tables_dir, DOCUMENTS), ~held_out, tokenizer_path())
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    return vector_search.search(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that is not the beginning of a longer one, in the chat template."""
    return chat_format.chat_texts(read_table(spark, tables_dir, "conversations"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and the like."""
    return main_text.main_texts(read_table(spark, tables_dir, "pages"), ["page_id", "url"])


def hard_negative_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and each of its positives.

    Every seventh embedding counts as one of the next label, which makes some
    near neighbours negatives.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
