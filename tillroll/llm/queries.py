"""The operators of this package over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)`` and reads the whole table that it
works on. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (bpe_automaton, extendible_shards, filter_audit, hamming_search, html_text, language_profiles, packing,
                          secret_scan, simhash, token_files, url_reputation, vector_dedup)
from tillroll.llm.word_tokens import tokenizer_file
from tillroll.session import new_work_dir

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's address; labelled pages of low quality or with toxic text count as bad."""
    labels = _table(spark, tables_dir, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"),
                             ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_reputation.judge_urls(_table(spark, tables_dir, "pages"), outcomes)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, of every document."""
    path = tokenizer_file(BYTE_BPE)
    read = bpe_automaton.decode(bpe_automaton.encode(_table(spark, tables_dir, "documents"), path), path)
    return read.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them are held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_profiles.learn_profiles(docs.where(~held_out))
    return (language_profiles.identify_languages(docs, profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by binary code, of every vector whose id is divisible by 50."""
    codes = hamming_search.binary_codes(_table(spark, tables_dir, "embeddings"))
    return hamming_search.nearest_codes(codes, codes.where("vec_id % 50 = 0"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the base spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(detector.kind) for detector in secret_scan.BASE],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from token files."""
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), path, tokenizer_file(WORD_BPE), end_id=1)
    return token_files.with_checksums(token_files.read_tokens(spark, path))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and text size of every document, read back from the shards."""
    path = new_work_dir(spark, "shards")
    docs = _table(spark, tables_dir, "documents")
    extendible_shards.write_shards(docs, path)
    return extendible_shards.read_shards(spark, path, docs.schema).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and group of every vector."""
    return vector_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE), end_id=2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and how many characters it has."""
    found = html_text.extract_text(_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return filter_audit.audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
