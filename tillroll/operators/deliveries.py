"""Reports over raw invoice lines, rejected ones included: late and repeated deliveries, and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_SUM_TYPE
from tillroll.operators.validation import is_valid, validate_lines
from tillroll.schema import RAW_FIELDS

MONTH = "yyyy-MM"
RETURNED = "Quantity:not_positive"


def late_lines_report(raw: DataFrame) -> DataFrame:
    """Lines per arrival month, how many were late, and the oldest month they are from.

    A line is late when its invoice month is two or more calendar months
    before its arrival month. Lines without a readable date are never late.
    """
    dates = validate_lines(raw).select(F.col("received_at").alias("arrived"), F.col("invoice_ts").alias("invoiced"))
    months = (F.year("arrived") - F.year("invoiced")) * 12 + F.month("arrived") - F.month("invoiced")
    lines = dates.select(F.date_format("arrived", MONTH).alias("arrival_month"),
                         F.when(months >= 2, F.date_format("invoiced", MONTH)).alias("late_month"))
    return lines.groupBy("arrival_month").agg(F.count(F.lit(1)).alias("lines"), F.count("late_month").alias("late_lines"),
                                              F.min("late_month").alias("oldest_invoice_month"))


def net_revenue(raw: DataFrame) -> DataFrame:
    """Sales, returned goods and the difference for each invoice month.

    Sales are the valid lines. Returns are the lines whose only fault is a
    quantity below zero; they count in their own month.
    """
    lines = validate_lines(raw).select(
        "error", "quantity_num", F.date_format("invoice_ts", MONTH).alias("month"),
        (F.col("quantity_num") * F.col("price_num")).try_cast(MONEY_SUM_TYPE).alias("amount"))
    returned = (F.col("error") == RETURNED) & (F.col("quantity_num") < 0)

    def total(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM_TYPE)

    months = lines.groupBy("month").agg(
        total(F.when(is_valid(), F.col("amount"))).alias("gross_revenue"),
        total(F.when(returned, -F.col("amount"))).alias("returned"),
        F.count_if(is_valid() | returned).alias("counted"))
    net = (F.col("gross_revenue") - F.col("returned")).cast(MONEY_SUM_TYPE)
    return months.where("counted > 0").select("month", "gross_revenue", "returned", net.alias("net_revenue"))


def resent_files(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines as an earlier file, each equally often, in any order.

    Returns ``file_name``, ``original_file`` (the first of all that match) and
    ``lines``. A file's lines are summed up as their number and two sums of
    64-bit hashes, so no file is gathered in one place. A null differs from an
    empty text.
    """
    fields = [part for name in RAW_FIELDS for part in (F.col(name).isNull(), F.col(name))]
    content = [F.sum(F.xxhash64(F.lit(seed), *fields).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    files = lines.groupBy("file_name").agg(F.min("src_order").alias("arrived"), F.count(F.lit(1)).alias("lines"), *content)
    same = ["lines", "sum_1", "sum_2"]
    originals = files.groupBy(*same).agg(F.min(F.struct("arrived", "file_name")).alias("first"))
    return (files.join(originals, same).where(F.col("file_name") != F.col("first.file_name"))
            .select("file_name", F.col("first.file_name").alias("original_file"), "lines"))
