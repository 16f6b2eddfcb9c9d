"""Headline KPIs are exact, and quarantine and CSV text survive as written."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators import reports
from tillroll.sources import  quarantine


def test_percent_rounds_half_away_from_zero(spark):
    counts = spark.createDataFrame([(7, 20000), (1, 3), (0, 0), (5, 5)], "part long, whole long")
    assert [r[0] for r in counts.select(M.percent(F.col("part"), F.col("whole"))).collect()] == [0.04, 33.33, 0.0, 100.0]


def test_mean_is_rounded_once_and_missing_quarantine_counts_zero(spark):
    # 4,000 lines that add up to 19.999: a mean of 0.00499975 is below half a cent
    fact = (spark.range(4000).select(F.when(F.col("id") == 0, Decimal("20.00")).otherwise(Decimal("0.00"))
                                     .cast("decimal(10,2)").alias("total_amount"), F.lit(1).alias("quantity")))
    keys = spark.range(3)
    row = reports.load_metrics(fact, keys, keys, None).first()
    assert (row.average_order_value, row.total_revenue, row.total_items_sold) == (0.01, 20.0, 4000)
    assert (row.invalid_records_rejected, row.data_quality_percentage, row.total_customers) == (0, 100.0, 3)
    less = fact.withColumn("total_amount", F.col("total_amount") - F.when(F.col("total_amount") > 0, Decimal("0.01"))
                           .otherwise(Decimal("0.00")))
    assert reports.load_metrics(less, keys, keys, None).first().average_order_value == 0.0


def test_quarantine_text_comes_back_as_written(spark, scratch_dir):
    rows = [(1, " lead", "tail "), (2, "", 'a "quoted", text'), (3, "two\nlines", "two\r\nlines"), (4, "é", None)]
    path = f"{scratch_dir}/quarantine"
    quarantine.write_quarantine(spark.createDataFrame(rows, quarantine.QUARANTINE_SCHEMA), path)
    assert sorted(tuple(r) for r in quarantine.read_quarantine(spark, path).collect()) == rows
