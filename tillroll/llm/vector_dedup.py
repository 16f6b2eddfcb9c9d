"""Near-duplicate vectors by quantised random projections and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bucket_links import link_buckets
from tillroll.llm.components import connected_components
from tillroll.llm.vectors import normalized, usable
from tillroll.llm.workers import importable
from tillroll.session import materialize

LEAST_COSINE = 0.93
# The width of a bucket in each projection, of how many pairs at the least cosine all tables may miss, and with how many
# unrelated vectors a vector may share a bucket of one table.
WIDTH, MOST_MISSED, MOST_STRANGERS = 2.0, 0.005, 40
LEAST_PROJECTIONS = 8
SEED = 7


def _meeting(cosine: float) -> float:
    """The probability that two unit vectors fall into one bucket of a random projection."""
    reach = WIDTH / math.sqrt(2 - 2 * cosine)
    beyond = math.erfc(reach / math.sqrt(2))
    return 1 - beyond - math.sqrt(2 / math.pi) / reach * (1 - math.exp(-reach * reach / 2))


def tables_for(rows: int, least_cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """How many tables to use, of how many projections each, for so many vectors.

    More vectors need more projections, or each would share its buckets with
    ever more unrelated ones and the compared pairs would grow with the square
    of the rows. More tables then keep near pairs from being missed.
    """
    projections = max(math.ceil(math.log(max(rows / MOST_STRANGERS, 1)) / -math.log(_meeting(0))), LEAST_PROJECTIONS)
    return math.ceil(math.log(MOST_MISSED) / math.log(1 - _meeting(least_cosine) ** projections)), projections


def buckets(rows: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """The bucket of each row of unit vectors in each table, as one integer per table."""
    random = np.random.default_rng(SEED)
    lines = random.standard_normal((rows.shape[1], tables * projections))
    cells = np.floor((rows @ lines + random.uniform(0, WIDTH, tables * projections)) / WIDTH).astype(np.int64)
    mix = random.integers(1, 1 << 62, projections) * 2 + 1
    return (cells.reshape(len(rows), tables, projections) * mix).sum(axis=2)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns, for every
    row, ``vec_id``, ``n_links`` (other vectors linked to it directly),
    ``component_id`` (the smallest ``vec_id`` that it reaches) and ``kept``
    (whether that is its own). A vector that is null, empty, zero or not
    finite, or that has no label, links with nothing; so do vectors of
    different lengths. Repeated rows are vectors of their own with the same id.

    Equal vectors of a label are folded into one that carries their number, so
    a group of copies costs one comparison. Pairs that share a bucket in
    several tables are counted in the first only.
    """
    importable(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.col("label"), usable("embedding").alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable") & F.col("label").isNotNull(),
                                          F.xxhash64("label", "embedding")))
    folded = materialize(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")))
    tables, projections = tables_for(folded.count(), least_cosine)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batches:
            for _, same in some.groupby(some["embedding"].map(len)):
                found = buckets(normalized(list(same["embedding"])), tables, projections)
                yield pd.DataFrame({"node": np.repeat(same["node"].to_numpy(), tables),
                                    "weight": np.repeat(same["weight"].to_numpy(), tables),
                                    "label": np.repeat(same["label"].to_numpy(), tables),
                                    "in_table": np.tile(np.arange(tables), len(same)), "cell": found.ravel()})

    label = f"label {folded.schema['label'].dataType.simpleString()}"
    size = F.size("embedding")
    cells = folded.select("node", "weight", "label", "embedding").mapInPandas(
        hashed, f"node long, weight long, {label}, in_table int, cell long")
    sizes = folded.select("node", size.alias("size"))
    members = materialize(cells.join(sizes, "node").select(
        F.xxhash64("label", "size", "in_table", "cell").alias("bucket"), "node", "weight", "in_table"))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = members.join(shared, "bucket", "left_semi")

    def near(pairs: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if "unit" not in pairs.attrs:
            pairs.attrs["unit"] = normalized(list(pairs["embedding"]))
            pairs.attrs["cells"] = buckets(pairs.attrs["unit"], tables, projections)
        unit, cell, table = pairs.attrs["unit"], pairs.attrs["cells"], pairs["in_table"].to_numpy()
        hit = np.einsum("ij,ij->i", unit[a], unit[b]) >= least_cosine
        both = np.flatnonzero(hit)
        first = (cell[a[both]] == cell[b[both]]).argmax(axis=1)
        hit[both] = first == table[a[both]]
        return hit

    found = link_buckets(members, near, folded.select("node", "embedding"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "root"))
    named = folded.select("node", "weight", "first_id").join(links, "node", "left").join(groups, "node", "left")
    firsts = named.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("least_id"))
    named = materialize(named.join(firsts, "component", "left").select(
        "node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("least_id", "first_id").alias("component_id")))
    return (rows.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
