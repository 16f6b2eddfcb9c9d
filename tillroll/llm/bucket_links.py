"""Compare the members of hash buckets in bounded pieces, whatever a bucket's size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import importable
from tillroll.session import materialize

MOST_AT_ONCE = 2000
FOLD_AT = 1_000_000

Compare = Callable[[pd.DataFrame, np.ndarray, np.ndarray], np.ndarray]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches over the links a-b."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _links_in_runs(rows: pd.DataFrame, ends: np.ndarray, linked: Compare) -> pd.DataFrame:
    """Link rows of one run; ends[i] is where row i's run ends. One result row per linked row."""
    size = len(rows)
    block, own = rows["block"].to_numpy(), rows["own"].to_numpy()
    links = np.zeros(size, dtype=np.int64)
    weight = rows["weight"].to_numpy()
    a_all, b_all, held = [], [], 0
    alive, step = np.arange(size), 1
    while len(alive := alive[alive + step < ends[alive]]):
        a, b = alive, alive + step
        fit = own[a] | (block[a] != block[b])
        a, b = a[fit], b[fit]
        hit = linked(rows, a, b)
        a, b = a[hit], b[hit]
        np.add.at(links, a, weight[b])
        np.add.at(links, b, weight[a])
        a_all.append(a)
        b_all.append(b)
        held += len(a)
        if held > FOLD_AT:  # a spanning star says as much as all links
            root = _roots(size, np.concatenate(a_all), np.concatenate(b_all))
            a_all, b_all = [np.flatnonzero(root != np.arange(size))], [root[root != np.arange(size)]]
            held = len(a_all[0])
        step += 1
    root = _roots(size, np.concatenate([*a_all, np.zeros(0, int)]), np.concatenate([*b_all, np.zeros(0, int)]))
    node = rows["node"].to_numpy()
    some = links > 0
    return pd.DataFrame({"bucket": pd.array([None] * int(some.sum()), dtype="Int64"), "node": node[some],
                         "root": node[root[some]], "links": links[some]})


def _pass(most: float, linked: Compare) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def whole(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        bucket = rows["bucket"].to_numpy()
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(rows)])
        size = np.repeat(sizes, sizes)
        if len(large := rows[size > most]):
            yield _left(large)
        keep = (size > 1) & (size <= most)
        if keep.any():
            run = sizes[(sizes > 1) & (sizes <= most)]
            yield _links_in_runs(rows[keep].reset_index(drop=True), np.repeat(np.cumsum(run), run), linked)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry, passed = None, None
        for rows in batches:
            if not len(rows):
                continue
            if passed is not None:  # more of a bucket that is already known to be too large
                more = rows["bucket"] == passed
                if more.any():
                    yield _left(rows[more])
                    rows = rows[~more]
                if not len(rows):
                    continue
                passed = None
            rows = rows if carry is None else pd.concat([carry, rows], ignore_index=True)
            last = rows["bucket"].to_numpy() == rows["bucket"].iloc[-1]
            carry = rows[last]
            yield from whole(rows[~last]) if not last.all() else ()
            if len(carry) > most:
                yield _left(carry)
                carry, passed = None, rows["bucket"].iloc[-1]
        if carry is not None:
            yield from whole(carry)

    return run


def _left(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"bucket": rows["bucket"].astype("Int64"), "node": rows["node"], "root": rows["node"], "links": 0})


def link_buckets(members: DataFrame, linked: Compare, payload: DataFrame | None = None,
                 most: int = MOST_AT_ONCE) -> DataFrame:
    """Find the links between members of the same bucket.

    ``members`` has ``bucket`` and ``node`` (longs, no nulls), ``weight`` (how
    many rows a node stands for) and ``in_table`` (which hash table the bucket
    is from). ``linked(rows, a, b)`` gets the rows of some buckets and two
    arrays of positions, and says which pairs are links. ``payload``, keyed by
    ``node``, holds further columns for ``linked``.

    Returns ``node``, ``root`` and ``links``: for each bucket and node with a
    link there, the smallest-placed node it reaches in that bucket and the
    weight of its direct partners. Pairs are never written out.

    Buckets of over ``most`` members aren't compared at once. They are cut
    into blocks, and every two blocks of a bucket meet in a piece of their
    own, so that no task holds more than two blocks and no pair is lost.
    """
    importable(members.sparkSession)
    schema = "bucket long, node long, root long, links long"

    def compared(rows: DataFrame, limit: float) -> DataFrame:
        rows = rows if payload is None else rows.join(payload, "node")
        # By the hash of the bucket: Spark would drop a repartition that an earlier join by bucket seems to make
        # needless, and then turn that join into one that no longer keeps buckets together.
        rows = rows.repartition(F.xxhash64("bucket"))
        return rows.sortWithinPartitions("bucket").mapInPandas(_pass(limit, linked), schema)

    first = materialize(compared(members.withColumns({"block": F.lit(0), "own": F.lit(True)}), most))
    found = first.where("bucket IS NULL").drop("bucket")
    large = first.where("bucket IS NOT NULL").select("bucket", "node").join(members, ["bucket", "node"])
    if large.isEmpty():
        return found
    blocks = large.groupBy("bucket").agg(F.ceil(F.count("*") / (most / 2)).cast("int").alias("blocks"))
    cells = (large.join(blocks, "bucket")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with")).alias("bucket"),
                     "node", "weight", "in_table", "block", (F.col("block") == F.col("with")).alias("own")))
    return found.unionByName(materialize(compared(cells, float("inf"))).drop("bucket"))
