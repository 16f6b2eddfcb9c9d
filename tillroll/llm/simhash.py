"""SimHash near-duplicates: fingerprints of word shingles, linked by multi-index hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bucket_links import link_buckets
from tillroll.llm.components import connected_components
from tillroll.llm.workers import map_arrow
from tillroll.session import materialize

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
HALF_BITS = 32
HASHES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in more than half of the shingles' XXH64 values. Fewer words than a
    shingle make one shingle; a text that is null or has no word gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    last = min(words_each, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist()
    hashed, votes = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        some = np.array([hashed(joined[a:b], SEED) for a, b in
                         zip(starts[i:i + HASHES_AT_ONCE], ends[i:i + HASHES_AT_ONCE])], dtype=">u8")
        votes += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a long) of every document."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [fingerprint(text, words_each) for text in batch.column("text").to_pylist()]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                                "bits": pa.array(bits, pa.int64())})

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                                 F.col("text").cast("string")), run, "doc_id long, text_hash long, bits long")


def _half_balls(bits: str) -> F.Column:
    """Table slots of a fingerprint: each 32-bit half as it is and with one bit flipped.

    Two halves that differ by up to two bits share a slot, since each flips one
    bit towards the other. Two fingerprints that differ by up to five bits
    always have such a half.
    """
    halves = [F.shiftrightunsigned(bits, HALF_BITS), F.col(bits).bitwiseAND(F.lit((1 << HALF_BITS) - 1))]
    return F.array(*[half.bitwiseXOR(F.lit((part << HALF_BITS) | flip))
                     for part, half in enumerate(halves) for flip in [0, *(1 << i for i in range(HALF_BITS))]])


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by up to ``most_bits`` differing bits.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id``, the smallest ``doc_id`` that a document reaches over any
    number of links, itself included, and ``component``, a fingerprint that
    names the group even where different texts share a ``doc_id``. Documents without a word share the
    fingerprint zero, and so one group. Repeated rows come back as often as
    they went in; a null ``doc_id`` keeps its row and never names a group that
    has another member. An empty table gives no rows.

    Equal fingerprints are folded before the search. Slots (see
    ``_half_balls``) then bring near ones together, and their whole distance
    decides. ``most_bits`` may be 0 to 5.
    """
    if not 0 <= most_bits <= 5:
        raise ValueError("two half-size segments with balls of one bit cover 5 differing bits at most")
    rows = materialize(fingerprints(docs, words_each))
    folded = materialize(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")))

    def near(pairs: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        node = pairs["node"].to_numpy().view(np.uint64)
        return np.bitwise_count(node[a] ^ node[b]) <= most_bits

    slots = folded.select(F.explode(_half_balls("bits")).alias("bucket"), F.col("bits").alias("node"),
                          F.lit(1).cast("long").alias("weight"), F.lit(0).alias("in_table"))
    groups = materialize(connected_components(link_buckets(slots, near).select("node", "root")))
    named = folded.join(groups, folded.bits == groups.node, "left")
    firsts = named.where("node IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("least_id"))
    names = materialize(named.join(firsts, "component", "left")
                        .select("bits", F.coalesce("least_id", "first_id").alias("component_id"),
                                F.coalesce("component", "bits").alias("component")))
    return rows.join(names, "bits").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "component")


def without_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Keep one row of each group: that with the smallest ``doc_id``, or one without an id if none has one.

    All columns stay. Different texts with one ``doc_id`` are judged apart.
    The rows to keep are chosen by hashes; whole documents move once, and
    repeated rows are told apart where that brings them together.
    """
    groups = near_duplicates(docs, words_each, most_bits)
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")]
    first = F.min(F.struct("no_id", "id", "text_hash")).alias("first")
    kept = materialize(groups.select(*keys, "text_hash", "component").groupBy("component").agg(first).select("first.*"))
    rows = docs.select(*keys, F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    names = ["id", "no_id", "text_hash"]
    return rows.join(kept, names, "left_semi").dropDuplicates(names).select("row.*")
