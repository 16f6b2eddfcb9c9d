"""A load of deliveries in which an invoice that comes again replaces its earlier version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators import validation
from tillroll.plans.load import load_time, stage_lines, write_load
from tillroll.session import stored, work_area
from tillroll.sinks.warehouse import Warehouse


def invoice_versions(staged: DataFrame) -> DataFrame:
    """Each file's version of each invoice, numbered by the files' arrival.

    A version is all lines, valid or not, that one file holds of an invoice.
    ``lines`` and ``revenue`` count its valid lines, ``revenue_before`` is the
    revenue of the version before, and ``current`` marks the last one. Files
    arrive in the order of their first line.
    """
    files = staged.groupBy("file_name").agg(F.min("src_order").alias("arrived"))
    amount = F.when(validation.is_valid(), money.to_cents(F.col("line_total")))
    versions = staged.where("invoice_no IS NOT NULL").groupBy("invoice_no", "file_name").agg(
        F.count_if(validation.is_valid()).alias("lines"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(money.MONEY_SUM_TYPE).alias("revenue"))
    in_order = Window.partitionBy("invoice_no").orderBy("arrived")
    # A null name is a file like any other.
    arrived = versions.join(files.withColumnRenamed("file_name", "file").hint("merge"), F.col("file_name").eqNullSafe(F.col("file"))).drop("file")
    return arrived.select("invoice_no", "file_name", F.row_number().over(in_order).cast("long").alias("versions"), "lines", "revenue",
                          F.lag("revenue").over(in_order).alias("revenue_before"),
                          F.lead("arrived").over(in_order).isNull().alias("current"))


def current_lines(staged: DataFrame, current: DataFrame) -> DataFrame:
    """The staged lines of current versions, and those without an invoice number.

    ``current`` has a row per invoice. That is small in a Parquet file but not
    in memory, so it is merged with the lines, never broadcast.
    """
    named = current.select(F.col("invoice_no").alias("invoice"), F.col("file_name").alias("file")).hint("merge")
    replaced = staged.join(named, (F.col("invoice_no") == F.col("invoice")) & F.col("file_name").eqNullSafe(F.col("file")), "left_semi")
    return replaced.unionByName(staged.where("invoice_no IS NULL"))


def load_corrections(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the warehouse's tables and quarantine with the current version of every delivered invoice.

    ``lines`` are all deliveries so far. The last version of an invoice counts
    as a whole, even if it has fewer lines than before or no valid one. Lines
    without an invoice number belong to no version and are only quarantined.
    Returns one row per invoice: its current file, the number of ``versions``,
    the valid ``lines`` and ``revenue`` of the current one, and the
    ``revenue_before`` it.
    """
    with work_area(spark, "corrections") as work:
        staged = stage_lines(spark, lines, f"{work}/lines", keep=["file_name"])
        current = stored(invoice_versions(staged).where("current").drop("current"), f"{warehouse.root.rstrip('/')}/invoice_versions")
        counted = current_lines(staged, current).drop("file_name")
        write_load(stored(counted, f"{work}/current"), warehouse, load_time(), work)
        return current
