"""A full load in which every delivered file is loaded whole or not at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import validation
from tillroll.plans.load import load_time, stage_lines, write_load
from tillroll.session import stored, work_area
from tillroll.sinks.warehouse import Warehouse

# Codes of values that are right, but that the warehouse's columns can't hold.
LIMIT_CODES = "^(?:[A-Za-z]+:(?:too_long|out_of_range)(?:;|$))+$"


def stop_reason() -> Column:
    """Why a file is stopped, from all its lines; null for one that may be loaded.

    A date that is no date says that the file's layout isn't understood, and a
    line whose only fault is a value too large for the warehouse would be lost
    without being wrong. Other faults only reject their lines.
    """
    return (F.when(F.bool_or(F.contains("error", F.lit("InvoiceDate:not_timestamp"))), "bad_date")
            .when(F.bool_or(F.col("error").rlike(LIMIT_CODES)), "does_not_fit")
            .when(~F.bool_or(validation.is_valid()), "no_valid_line"))


def judge_files(staged: DataFrame) -> DataFrame:
    """``file_name``, the ``reason`` to stop it, and its lines, valid lines and rejected lines."""
    return staged.groupBy("file_name").agg(
        stop_reason().alias("reason"), F.count("*").alias("lines"),
        F.count_if(validation.is_valid()).alias("valid"), F.count_if(~validation.is_valid()).alias("rejected"))


def strict_load(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the warehouse's tables and quarantine with the lines of all files that pass.

    One verdict for each file decides every write, so a stopped file leaves no
    fact, customer, product or quarantined line. Transaction ids have no gaps
    where a file was stopped. Returns one row per file with its ``status``,
    the ``reason`` it was stopped for, its ``lines``, and how many of them were
    loaded and rejected.
    """
    report_path = f"{warehouse.root.rstrip('/')}/file_report"
    with work_area(spark, "strict") as work:
        staged = stage_lines(spark, lines, f"{work}/lines", keep=["file_name"])
        files = stored(judge_files(staged), f"{work}/files")
        # A null name is a file like any other.
        passed = files.where("reason IS NULL").select(F.col("file_name").alias("passed"))
        accepted = staged.join(passed, staged["file_name"].eqNullSafe(passed["passed"]), "left_semi").drop("file_name")
        write_load(stored(accepted, f"{work}/accepted"), warehouse, load_time(), work)
        loaded = F.col("reason").isNull()
        return stored(files.select(
            "file_name", F.when(loaded, "loaded").otherwise("stopped").alias("status"), "reason", "lines",
            F.when(loaded, F.col("valid")).otherwise(0).alias("loaded_lines"),
            F.when(loaded, F.col("rejected")).otherwise(0).alias("rejected_lines")), report_path)
