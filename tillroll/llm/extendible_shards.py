"""Deal documents into shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.session import materialize

SHARD_BYTES = 32 << 20
HASH_BITS = 64
# A directory of up to this many entries (some 60 MB) is sent to all executors.
MOST_BROADCAST = 1_000_000


def _hash_bits() -> Column:
    return F.lpad(F.bin(F.xxhash64("doc_id", "text")), HASH_BITS, "0")


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")


def _directory(rows: DataFrame, depth: int, deepest: int, most_bytes: int) -> DataFrame:
    """Split each bucket of ``depth`` hash bits, one bit at a time, until its parts fit.

    Returns every prefix of ``deepest`` bits as ``leaf`` with the ``bucket``
    that holds it; ``bucket`` is null where even the leaf is too large.
    """
    leaves = rows.groupBy(F.substring("hash", 1, deepest).alias("leaf")).agg(F.sum("bytes").alias("bytes"))
    buckets = (leaves.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
               .withColumn("bucket", F.substring("leaf", F.lit(1), F.col("bits"))))
    fits = buckets.groupBy("bucket").agg(F.sum("bytes").alias("total")).where(F.col("total") <= most_bytes)
    return (buckets.join(fits, "bucket", "left").groupBy("leaf")
            .agg(F.min_by("bucket", F.when(F.col("total").isNotNull(), F.col("bits"))).alias("bucket")))


def assign_shards(docs: DataFrame, most_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` to every document, so that no shard has over ``most_bytes`` of text.

    A shard is named ``s`` and the hash bits that its documents share. The
    directory starts with one shard for all, and only shards that are too
    large split, each on its next bit. Hashes are of ``doc_id`` and ``text``.
    Copies of one row have equal hashes; if they alone are too large, they go
    to numbered shards that hold as many as fit. So does a text that is larger
    than a shard: it gets one to itself. Null texts have no bytes. All rows
    and columns stay (a column named ``shard`` is replaced); an empty table
    gives no rows.

    Sizes by hash prefix decide the directory, so texts aren't shuffled for it.
    """
    rows = materialize(docs.select(_hash_bits().alias("hash"), _text_bytes().alias("bytes"))
                       .where(F.col("bytes") <= most_bytes))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    more = math.ceil(math.log2(max(total / most_bytes, 1))) + 4
    kept = docs.drop("shard").columns
    # In one column, the documents' own columns can't clash with those needed here.
    named = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), _hash_bits().alias("_hash"), _text_bytes().alias("_bytes"),
                        F.lit(None).cast("string").alias("_bucket"))
    depth = 0
    while depth < HASH_BITS:
        deepest = min(depth + more, HASH_BITS)
        found = materialize(_directory(rows, depth, deepest, most_bytes))
        entries = found.toDF("_leaf", "_found")
        entries = F.broadcast(entries) if found.count() <= MOST_BROADCAST else entries
        named = (named.join(entries, F.substring("_hash", 1, deepest) == F.col("_leaf"), "left")
                 .withColumn("_bucket", F.coalesce("_bucket", "_found")).drop("_leaf", "_found"))
        large = found.where("bucket IS NULL").select("leaf")
        if large.isEmpty():
            break
        rows = rows.join(large, F.substring("hash", 1, deepest) == F.col("leaf"), "left_semi")
        depth = deepest
    # equal hashes: at most this many consecutive rows share a number
    each = F.greatest(F.floor(F.lit(most_bytes) / F.greatest("_bytes", F.lit(1))), F.lit(1))
    number = F.floor(F.monotonically_increasing_id() / each).cast("string")
    own = F.concat(F.col("_hash"), F.lit("."), number)
    fits = F.col("_bytes") <= most_bytes
    return named.select("row.*", F.concat(F.lit("s"), F.when(fits, F.coalesce("_bucket", own)).otherwise(own)).alias("shard"))


def write_shards(docs: DataFrame, path: str, most_bytes: int = SHARD_BYTES) -> None:
    """Write each shard of ``docs`` to a folder of its own below ``path``, which must not exist."""
    (assign_shards(docs, most_bytes).repartitionByRange("shard", F.xxhash64("doc_id"))
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents of all shards, with ``shard``; a filter on it reads only those folders.

    ``schema`` is that of the documents written, which an empty table leaves no file to tell.
    """
    fields = [field for field in schema if field.name.lower() != "shard"]
    return spark.read.schema(StructType([*fields, StructField("shard", StringType())])).parquet(path)
