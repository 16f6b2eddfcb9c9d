"""Gap-free positions in input order, computed in parallel.

A global ``row_number() OVER (ORDER BY k)`` runs in a single task. Instead the
rows are range-partitioned by the order key and sorted within each partition,
where their places are counted as they are written. A row's position is its
place plus the number of rows in all earlier partitions. That table of offsets
has one row per partition, which makes it safe to broadcast. Full rows move
once, and the result does not depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_work_dir, stored

_PLACE = "_place"
# monotonically_increasing_id puts the partition above this many bits, and the place in it below.
_PLACE_BITS = 33

# One task sorts one partition, so this bounds its work.
ROWS_PER_PARTITION = 4_000_000


def partition_count(df: DataFrame, rows: int | None = None) -> int:
    """At least one range per shuffle partition, more when ranges would grow large.

    The row count is a cheap pass over a stored input (Parquet counts come
    from footers).
    """
    partitions = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = df.count() if rows is None else rows
    return max(partitions, -(-rows // ROWS_PER_PARTITION))


def add_positions(df: DataFrame, order_by: str | Sequence[str], out_col: str = "row_index", partitions: int | None = None,
                  rows: int | None = None, work: str | None = None) -> DataFrame:
    """Add ``out_col``: the number of rows of ``df`` that come before a row by ``order_by``.

    ``order_by`` names one or more columns that are unique together. The
    ordered rows are stored under ``work``, by default a new folder of the
    shared work folder. ``rows`` is their number, if the caller knows it.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    folder = work or new_work_dir(df.sparkSession, "positions")
    ordered = df.repartitionByRange(partitions or partition_count(df, rows), *order).sortWithinPartitions(*order)
    placed = stored(ordered.withColumn(_PLACE, F.monotonically_increasing_id()), f"{folder}/{out_col}")

    partition = F.shiftright(_PLACE, _PLACE_BITS)
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    sizes = placed.groupBy(partition.alias("_partition")).agg((F.max(place) + 1).alias("_rows"))
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_partition", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (placed.withColumn("_partition", partition).join(F.broadcast(offsets), "_partition")
            .withColumn(out_col, (F.col("_offset") + place).cast("long"))
            .drop("_partition", "_offset", _PLACE))


def source_row_index(lines: DataFrame) -> DataFrame:
    """Every input line with its zero-based position among all lines."""
    return add_positions(lines.select("src_order"), "src_order", "row_index")


def transaction_ids(valid: DataFrame, first: int = 0, order_col: str = "src_order", partitions: int | None = None,
                    rows: int | None = None, work: str | None = None) -> DataFrame:
    """Valid lines with ``transaction_id`` TXN_<first + position>, gap-free.

    ``rows``, when the caller already knows it, is the number of valid lines.
    """
    numbered = add_positions(valid, order_col, "_txn", partitions, rows, work)
    txn = F.concat(F.lit("TXN_"), (F.col("_txn") + F.lit(first)).cast("string"))
    return numbered.withColumn("transaction_id", txn).drop("_txn")
