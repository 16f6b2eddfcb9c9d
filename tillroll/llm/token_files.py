"""Token ids as Parquet files that can be read in parts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.word_tokens import word_tokenizer
from tillroll.llm.workers import ROWS_AT_ONCE, importable, integer_lists, list_buffers, map_arrow

# Ids repeat, so they get a dictionary (which packs an id in as many bits as
# the vocabulary needs). Ascending numbers get delta encoding, which the v2
# writer uses for integers without a dictionary.
FILE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.dictionary.page.size": str(2 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}
SCHEMA = "doc_id long, part int, start_in_part long, n_tokens int, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize every whole text, end it with ``end_id`` and write the ids by ascending ``doc_id``.

    A null text gives only the end id; rows without ``doc_id`` come first, and
    repeated rows stay. Other columns are ignored. An empty table leaves files
    without rows. Files, and the rows in them, are in order, so row groups and
    pages have narrow ``doc_id`` bounds: a reader that filters on ``doc_id``
    or leaves out ``ids`` skips the rest. ``path`` must not exist.
    """
    importable(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                ids = [b + end for b in encode(some.column("text").to_pylist())]
                sizes = np.array([len(b) // 4 for b in ids])
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.record_batch({
                    "doc_id": some.column("doc_id"), "part": pa.array(np.full(len(ids), part, dtype=np.int32)),
                    "start_in_part": pa.array(starts), "n_tokens": pa.array(sizes.astype(np.int32)),
                    "ids": integer_lists(ids)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(run, SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from the files.

    Spark reads only the columns that are used later; without ``ids`` this
    reads the small ones alone.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    # one row for each task that wrote, so it always fits a broadcast and the ids stay where they are
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), F.col("n_tokens").cast("long"), "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums = [zlib.crc32(ids) for ids in list_buffers(batch.column("ids"))]
        kept = {name: batch.column(name) for name in ("doc_id", "start", "n_tokens")}
        return pa.record_batch(kept | {"ids_crc32": pa.array(sums, pa.int64())})

    return map_arrow(tokens.select("doc_id", "start", "n_tokens", "ids"), run,
                     "doc_id long, start long, n_tokens long, ids_crc32 long")
