"""Products that are bought together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

# The products of a larger invoice are split into pieces of about this many, each paired in a task of its own.
PIECE = 1_000
# About how many pairs one task counts: their table takes some 100 bytes a pair.
PAIRS_AT_ONCE = 1_000_000


def _pairs(baskets: DataFrame, piece: int, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """The number of invoices that hold both products, for each pair with ``stock_code < other_code``.

    Few bytes of invoices make many pairs, so the number of tasks follows from the pairs.
    """
    products = baskets.groupBy("invoice_no").agg(F.count("*").alias("n"))
    pairs = products.agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = max(baskets.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / pairs_at_once))
    sizes = products.select("invoice_no", F.ceil(F.col("n") / piece).cast("int").alias("pieces")).where("pieces > 1")
    split = baskets.join(sizes, "invoice_no", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    # Each product is in one piece, and meets the products of all pieces.
    others = split.select("invoice_no", F.pmod(F.xxhash64("stock_code"), "pieces").cast("int").alias("piece"),
                          F.col("stock_code").alias("other_code"))
    every = split.select("invoice_no", "stock_code", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    group = ["invoice_no", "piece"]
    return (every.repartition(tasks, *group).join(others.repartition(tasks, *group), group).where("stock_code < other_code")
            .groupBy("stock_code", "other_code").agg(F.count("*").alias("together")))


def bought_together(fact: DataFrame, work: str, n: int = 10, piece: int = PIECE) -> DataFrame:
    """For each product, the ``n`` others that share most invoices with it.

    ``together`` counts the invoices that hold both, and ``share`` is its part
    of the product's own invoices. Ties go by code. A product counts once per
    invoice, and one that is always alone has no row. Each pair is counted in
    one direction; the counts are then read in both.
    """
    baskets = stored(fact.where("invoice_no IS NOT NULL AND stock_code IS NOT NULL")
                     .select("invoice_no", "stock_code").distinct(), f"{work}/baskets")
    pairs = stored(_pairs(baskets, piece), f"{work}/pairs")
    both = pairs.unionByName(pairs.select(F.col("other_code").alias("stock_code"), F.col("stock_code").alias("other_code"), "together"))
    best = Window.partitionBy("stock_code").orderBy(F.desc("together"), "other_code")
    top = both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
    invoices = baskets.groupBy("stock_code").agg(F.count("*").alias("invoices"))
    return top.join(invoices, "stock_code").select(
        "stock_code", "position", "other_code", "together", (F.col("together") / F.col("invoices")).alias("share"))
