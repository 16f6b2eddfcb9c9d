"""A full load that first mends rejected lines whose missing values other lines of their invoice tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import validation
from tillroll.plans.load import load_time, stage_lines, write_judged
from tillroll.session import stored, work_area
from tillroll.sinks.warehouse import Warehouse

# A line can be mended if it has no other faults than these.
MENDABLE = "^(?:(?:InvoiceDate:missing|InvoiceDate:not_timestamp|Country:missing)(?:;|$))+$"


def mended_lines(staged: DataFrame) -> DataFrame:
    """The staged lines that can be mended, with ``invoice_ts`` and ``country`` filled.

    The valid lines of the same invoice must agree on one invoice time, or on
    one country but for its case; empty countries don't count. The country is
    spelt as on the first line that has one. A line stays out if one of its
    faults can't be mended. Only lines of invoices with such a fault are
    compared.
    """
    faulty = staged.where(F.col("error").rlike(MENDABLE))
    asked = faulty.select("invoice_no").distinct()
    named = F.col("country") != ""
    told = (staged.where(validation.is_valid()).select("src_order", "invoice_no", "invoice_ts", "country")
            .join(asked, "invoice_no", "left_semi").groupBy("invoice_no").agg(
                F.min("invoice_ts").alias("time"), F.max("invoice_ts").alias("last_time"),
                F.min(F.when(named, F.lower("country"))).alias("place"), F.max(F.when(named, F.lower("country"))).alias("last_place"),
                F.min_by("country", F.when(named, F.col("src_order"))).alias("spelt")))
    no_date, no_country = F.contains("error", F.lit("InvoiceDate:")), F.contains("error", F.lit("Country:"))
    agreed = (~no_date | (F.col("time") == F.col("last_time"))) & (~no_country | (F.col("place") == F.col("last_place")))
    filled = faulty.join(told, "invoice_no").where(agreed).withColumns({
        "invoice_ts": F.when(no_date, F.col("time")).otherwise(F.col("invoice_ts")),
        "country": F.when(no_country, F.col("spelt")).otherwise(F.col("country"))})
    return filled.select(*staged.columns)


def recover_rejects(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the warehouse's tables and quarantine, with every line that can be mended among the facts.

    Returns one row per mended line: ``src_order``, the ``error`` that it had,
    and its ``transaction_date`` and ``country`` now.
    """
    with work_area(spark, "recovery") as work:
        staged = stage_lines(spark, lines, f"{work}/lines")
        mended = stored(mended_lines(staged), f"{work}/mended")
        valid, rejected = staged.where(validation.is_valid()), staged.where(~validation.is_valid())
        rest = stored(rejected.join(mended.select("src_order"), "src_order", "left_anti"), f"{work}/rest")
        # Only rejected lines are stored again; the valid ones, by far the most, stay where they are staged.
        accepted = valid.unionByName(mended.withColumn("error", F.lit("")))
        write_judged(accepted, rest, accepted.count(), rest.count(), warehouse, load_time(), work)
        return stored(mended.select("src_order", "error", F.col("invoice_ts").alias("transaction_date"), "country"),
                      f"{warehouse.root.rstrip('/')}/recovered_lines")
