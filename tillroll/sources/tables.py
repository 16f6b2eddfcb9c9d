"""Stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables of this project.
INVOICE_LINES = "invoice_lines"
LANDING_FILES = "landing_files"
MARKETPLACE_LINES = "marketplace_lines"
STORED_CUSTOMERS = "warehouse_customers"
STORED_PRODUCTS = "warehouse_products"
STORED_TRANSACTIONS = "warehouse_transactions"
STORED_REJECTS = "rejected_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet gives pruning and pushdown."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer input splits than cores.

    Parquet splits by row group, so a small file with a few large row groups
    is read by a few tasks while the per-line rules are CPU-heavy. A large
    input already has far more splits than cores and is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stored_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored warehouse tables under their warehouse names."""
    return {
        "dim_customers": load(spark, folder, STORED_CUSTOMERS),
        "dim_products": load(spark, folder, STORED_PRODUCTS),
        "fact_transactions": load(spark, folder, STORED_TRANSACTIONS),
    }
