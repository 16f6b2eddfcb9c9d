"""Prepare a document table for training: language, near-duplicates, secrets, packing.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table. Each
stage takes all documents that the one before kept; its result is written to
the session's shared work folder and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language_profiles, packing, secret_scan, simhash
from tillroll.llm.word_tokens import tokenizer_file
from tillroll.session import new_work_dir


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without any letter go.

    Profiles are learned from the labelled documents. If none has a label,
    languages can't be told apart and ``lang`` stays as it is.
    """
    return language_profiles.with_languages(docs, language_profiles.learn_profiles(docs))


def deduplicated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, once."""
    return simhash.without_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask live credentials in ``text`` and keep ``n_chars`` right; every document stays."""
    masked = secret_scan.remove_live_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("language ID", identified),
    ("SimHash near-dedup", deduplicated),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
