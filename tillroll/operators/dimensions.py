"""Merging new keys into stored dimensions without touching stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import star


def merge_dimension(stored: DataFrame, valid: DataFrame, dimension: str, key: str,
                    attribute: str, run_ts: Column | None = None) -> DataFrame:
    """Every stored row, plus one row per unseen key with its first line's attribute.

    Keys compare exactly; stored repeats and null keys stay as they are, and
    stored attributes never change. ``created_at`` is kept for stored rows and
    is the load time for added ones.
    """
    def shape(df, origin):
        return df.select(F.lit(dimension).alias("dimension"), F.col(key).alias("key"),
                         F.col(attribute).alias("attribute"), F.lit(origin).alias("origin"),
                         F.col("created_at").cast("timestamp").alias("created_at"))

    stored_keys = stored.select(key).where(F.col(key).isNotNull()).distinct()
    added = (star.first_attribute(valid, key, attribute).join(stored_keys, key, "left_anti")
             .withColumn("created_at", run_ts if run_ts is not None else F.current_timestamp()))
    return shape(stored, "stored").unionByName(shape(added, "new"))


def merge_dimensions(customers: DataFrame, products: DataFrame, valid: DataFrame,
                     run_ts: Column | None = None) -> DataFrame:
    return (merge_dimension(customers, valid, "customers", "customer_id", "country", run_ts)
            .unionByName(merge_dimension(products, valid, "products", "stock_code", "description", run_ts)))


def as_table(merged: DataFrame, dimension: str, key: str, attribute: str) -> DataFrame:
    """The merged rows of one dimension in warehouse columns."""
    return merged.where(F.col("dimension") == dimension).select(
        F.col("key").alias(key), F.col("attribute").alias(attribute), "created_at")
