"""From raw documents to training tokens, in five stages.

Every stage is a function of ``(spark, docs, root)``. Its result is written as
Parquet and read back as the next stage's documents, so a run that loses
executors repeats one stage at most. All stages but the last return the columns
of ``documents``: ``doc_id, text, lang, source, n_chars`` and any further ones, as
they came. Documents without an id are kept and treated like the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm import bpe_tokens, near_duplicates, passage_classifier, personal_data, source_mixing
from fareframe.llm.stored import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.5."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    rows = docs.select("text", F.struct("*").alias("document"))
    scored = passage_classifier.score_documents(rows, passage_classifier.train(docs, labels))
    return scored.where("score >= 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of rows that repeat each other."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind and count the characters again; a null text keeps its count."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Thin out or repeat documents so that sources, languages and topics reach their target weights."""
    text = F.coalesce("text", F.lit(""))
    weighed = docs.select(
        "source",
        "lang",
        source_mixing.coarse_topic(text).alias("topic"),
        source_mixing.count_tokens(text).alias("n_tokens"),
        F.coalesce("doc_id", F.xxhash64("text")).alias("drawn_by"),
        F.struct("*").alias("document"),
    )
    rated = source_mixing.keep_probabilities(weighed, budget_share=1.0)
    copies = rated.withColumn("copies", source_mixing.draw_copies(F.col("drawn_by"), F.col("rate"))).where("copies > 0")
    return copies.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` (packed 32-bit numbers) and the ``text`` that they decode to."""
    vocabulary = bpe_tokens.read_vocabulary()
    # Decoded in the process that makes the ids: they need not be stored in between, and a task has one Python process.
    return bpe_tokens.encode_texts(docs, vocabulary, lambda rows: bpe_tokens.decode_rows(rows, vocabulary), bpe_tokens.DECODED)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
