"""The fact table stored for fast access by month and by customer.

Files are partitioned into one folder per month (``month=yyyy-MM``), so a
filter on ``month`` prunes whole folders. Within each file, rows are sorted by
``customer_id`` (nulls first) and then ``transaction_date``, so Parquet
min/max statistics let a customer filter skip row groups.

The write range-partitions on (month, customer_id, transaction_date,
transaction_id) rather than hash-partitioning on month: one task per month
would put a whole month, or one large customer, in a single task. Range
boundaries split even a customer that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reports import month_of
from tillroll.sinks.warehouse import FACT_SCHEMA

CLUSTERED_SCHEMA = FACT_SCHEMA + ", month string"


def write_clustered_fact(fact: DataFrame, path: str, partitions: int | None = None,
                         max_records_per_file: int = 5_000_000) -> None:
    """Write ``fact`` partitioned by month and sorted by customer within each month."""
    n = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = fact.withColumn("month", month_of(F.col("transaction_date")))
    order = [F.col("month"), F.col("customer_id").asc_nulls_first(), F.col("transaction_date"),
             F.col("transaction_id")]
    (keyed.repartitionByRange(n, *order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("month")
     .parquet(path))


def read_clustered_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with ``month`` as text; filters on it prune folders."""
    return spark.read.schema(CLUSTERED_SCHEMA).parquet(path)
