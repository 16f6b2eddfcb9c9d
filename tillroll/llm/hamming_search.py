"""Exact nearest binary codes by incremental multi-index hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import normalized, usable
from tillroll.llm.workers import importable
from tillroll.session import materialize

NEIGHBOURS = 10
SEGMENTS, SEGMENT_BITS = 4, 16
# Codes that one task indexes at a time, and queries that it answers with them.
CODES_AT_ONCE, QUERIES_AT_ONCE = 8192, 4096
SEED = 11


def binary_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and a 64-bit ``code``: on which side of 64 random planes a vector lies.

    Rows whose vector is null, empty, zero or not finite have no code and are
    left out. The planes of shorter vectors are the first parts of those of
    longer ones, so a shorter vector counts as one that ends in zeros.
    """
    importable(vectors.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, same in rows.groupby(rows["embedding"].map(len)):
                planes = np.random.default_rng(SEED).standard_normal((size, 64))
                above = normalized(list(same["embedding"])) @ planes > 0
                yield pd.DataFrame({"vec_id": same["vec_id"], "code": np.packbits(above, axis=1).view(">i8")[:, 0].astype("i8")})

    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInPandas(
        run, "vec_id long, code long")


def _segments(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint64)[:, None] >> np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64) & np.uint64(0xFFFF)


class SegmentIndex:
    """Codes sorted by each of their segments, searched in growing Hamming balls."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes.view(np.uint64)
        values = _segments(codes).astype(np.int64)
        self.order = [np.argsort(values[:, s], kind="stable") for s in range(SEGMENTS)]
        self.start = [np.searchsorted(values[order, s], np.arange((1 << SEGMENT_BITS) + 1))
                      for s, order in enumerate(self.order)]
        self.rings: list[np.ndarray] = []

    def _ring(self, radius: int) -> np.ndarray:
        """All segment values with ``radius`` bits set."""
        while len(self.rings) <= radius:
            bits = combinations([1 << i for i in range(SEGMENT_BITS)], len(self.rings))
            self.rings.append(np.array([sum(b) for b in bits], dtype=np.int64))
        return self.rings[radius]

    def nearest(self, code: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``most`` nearest codes; equal distances go by id.

        When radius r is done in the first s segments, a code not yet met
        differs by more than r bits in those and by r or more in the others,
        so all codes up to a distance of 4r + s - 1 have been met. The search
        ends once that covers the last neighbour.
        """
        seen = np.zeros(len(self.codes), dtype=bool)
        found, far = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        parts = _segments(code)[0].astype(np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for s in range(SEGMENTS):
                value = parts[s] ^ self._ring(radius)
                low, high = self.start[s][value], self.start[s][value + 1]
                full = high > low
                low, size = low[full], (high - low)[full]
                places = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
                new = self.order[s][places]
                new = new[~seen[new]]
                seen[new] = True
                found = np.r_[found, new]
                far = np.r_[far, np.bitwise_count(self.codes[new] ^ code.view(np.uint64)[0]).astype(np.int64)]
                if (far <= SEGMENTS * radius + s).sum() >= most or len(found) == len(self.codes):
                    best = np.lexsort((self.ids[found], far))[:most]
                    return self.ids[found[best]], far[best]
        raise AssertionError("the largest radius covers every code")


def _masks(width: int, radius: int) -> F.Column:
    """All numbers of ``width`` bits with ``radius`` of them set, as one constant array."""
    ring = ",".join(str(sum(bits)) for bits in combinations([1 << i for i in range(width)], radius))
    return F.split(F.lit(ring), ",").cast("array<long>")


def nearest_codes(codes: DataFrame, queries: DataFrame, most: int = NEIGHBOURS) -> DataFrame:
    """The ``most`` nearest codes of every query, exactly.

    Both tables have ``vec_id`` and ``code``. Returns ``query_id``, ``place``
    (from 1), ``vec_id`` and ``distance`` in bits; equal distances go by
    ``vec_id``. A query that is also among the codes finds itself. Fewer codes
    than ``most`` give them all; no codes or no queries give no rows. Repeated
    rows of ``codes`` count once for each row.

    Codes are cut into segments of about as many bits as there are digits in
    their number, and each segment is a table of its own. In round r, the open
    queries look up all segment values that differ from theirs by r bits. A
    code that they haven't met yet then differs by more than r bits in every
    segment, so a query closes once its last neighbour is nearer than that.
    Queries whose next round would look up more values than there are codes
    are compared with all codes instead, in blocks.

    Equal codes and equal queries are searched once. Of equal codes, only the
    first ``most`` can be neighbours.
    """
    first = Window.partitionBy("code").orderBy("vec_id")
    rows = materialize(codes.select("vec_id", "code").withColumn("n", F.row_number().over(first)).where(F.col("n") <= most))
    known = materialize(rows.where("n = 1").select("code", F.col("vec_id").alias("first_id")))
    queries = materialize(queries.select("vec_id", "code").distinct())
    waiting = materialize(queries.select(F.col("code").alias("query")).distinct())
    total, wanted = known.count(), min(most, rows.count())
    count = min(max(round(64 / math.log2(max(total, 2))), 2), 8)
    bounds = [64 * i // count for i in range(count + 1)]
    segments = list(enumerate(zip(bounds, bounds[1:])))

    def value(code: str, low: int, high: int) -> F.Column:
        return F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << (high - low)) - 1))

    table = materialize(known.select("code", "first_id", F.posexplode(F.array(*[value("code", *ends) for _, ends in segments]))
                                     .alias("segment", "value")))
    nearest = Window.partitionBy("query").orderBy("distance", "first_id")
    best, closed = None, None
    for radius in range(64):
        if sum(math.comb(high - low, radius) for _, (low, high) in segments) > total or waiting.isEmpty():
            break
        probes = waiting.select("query", F.explode(F.array(*[
            F.struct(F.lit(i).alias("segment"), value("query", *ends).alias("own"), _masks(ends[1] - ends[0], radius).alias("masks"))
            for i, ends in segments])).alias("part"))
        probes = probes.select("query", "part.segment", F.col("part.own").alias("own"), F.explode("part.masks").alias("mask"))
        met = (probes.select("query", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("value")).join(table, ["segment", "value"])
               .select("query", "code", "first_id", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance")))
        met = met if best is None else met.unionByName(best)
        best = materialize(met.distinct().withColumn("place", F.row_number().over(nearest))
                           .where(F.col("place") <= most).drop("place"))
        covered = count * (radius + 1) - 1
        near = best.join(rows.select("code"), "code").where(F.col("distance") <= covered).groupBy("query").count()
        done = near.where(F.col("count") >= wanted).select("query")
        done = materialize(best.join(done, "query", "left_semi"))
        closed = done if closed is None else closed.unionByName(done)
        over = done.select("query").distinct()
        waiting = materialize(waiting.join(over, "query", "left_anti"))
        best = best.join(over, "query", "left_anti")
    found = _compared_with_all(known, waiting, most)
    found = found if closed is None else found.unionByName(closed.select("query", "code", "distance"))
    place = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (found.join(rows, "code").join(queries.toDF("query_id", "query"), "query")
            .withColumn("place", F.row_number().over(place)).where(F.col("place") <= most)
            .select("query_id", "place", "vec_id", F.col("distance").cast("int")))


def _compared_with_all(known: DataFrame, waiting: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest codes of each query in ``waiting``: ``query``, ``code`` and ``distance``.

    Codes and queries are dealt into blocks that meet one pair at a time, each
    with an index of its own.
    """
    importable(known.sparkSession)
    code_blocks = -(-known.count() // CODES_AT_ONCE) or 1
    query_blocks = -(-waiting.count() // QUERIES_AT_ONCE) or 1

    def dealt(rows: DataFrame, own: int, others: int, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("code"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        rows = rows.select("id", "code", mine.alias("mine"), other.alias("other"), F.lit(asks).alias("asks"))
        return rows.select("id", "code", "asks", F.col("other" if asks else "mine").alias("code_block"),
                           F.col("mine" if asks else "other").alias("query_block"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        ids, all_codes = rows["id"].to_numpy(), rows["code"].to_numpy()
        columns: dict[str, list] = {"query": [], "first_id": [], "distance": []}
        if asks.any() and not asks.all():
            index = SegmentIndex(ids[~asks], all_codes[~asks])
            for query in np.flatnonzero(asks):
                near, far = index.nearest(all_codes[query:query + 1], most)
                columns["query"] += [all_codes[query]] * len(near)
                columns["first_id"] += near.tolist()
                columns["distance"] += far.tolist()
        return pd.DataFrame(columns, dtype="int64")

    both = dealt(known.select(F.col("first_id").alias("id"), "code"), code_blocks, query_blocks, False).unionByName(
        dealt(waiting.select(F.lit(0).cast("long").alias("id"), F.col("query").alias("code")), query_blocks, code_blocks, True))
    found = both.groupBy("code_block", "query_block").applyInPandas(search, "query long, first_id long, distance long")
    best = Window.partitionBy("query").orderBy("distance", "first_id")
    return (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            .join(known, "first_id").select("query", "code", F.col("distance").cast("int").alias("distance")))
