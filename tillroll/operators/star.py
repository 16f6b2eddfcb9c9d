"""Star-schema tables built from validated lines.

Dimensions keep the attributes of each key's first valid line. A hash
aggregate, combined before the shuffle, first finds where each attribute of a
key was seen first, so a key may hold any share of the lines. ``min_by``, which
sorts its rows when it is used on text, then only gets these few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators import ordering


def _load_time(run_ts: Column | None) -> Column:
    return (run_ts if run_ts is not None else F.current_timestamp()).cast("timestamp")


def first_attribute(valid: DataFrame, key: str, attribute: str, within: Sequence[str] = ()) -> DataFrame:
    """One row per key with the attribute of its smallest ``src_order`` (null kept).

    ``within`` names columns whose values are loads of their own, each with its
    own keys and ``src_order``.
    """
    ordered = valid.where(" AND ".join(f"{name} IS NOT NULL" for name in ("src_order", *within)))
    firsts = ordered.groupBy(*within, key, attribute).agg(F.min("src_order").alias("src_order"))
    return firsts.groupBy(*within, key).agg(F.min_by(attribute, "src_order").alias(attribute))


def dim_customers(valid: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Customers of the valid lines, with the country of each one's first line."""
    return first_attribute(valid, "customer_id", "country").withColumn("created_at", _load_time(run_ts))


def dim_products(valid: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Products of the valid lines, with the description of each one's first line."""
    return first_attribute(valid, "stock_code", "description").withColumn("created_at", _load_time(run_ts))


def money_columns(valid: DataFrame) -> DataFrame:
    """Valid lines with the price and the unrounded line total rounded to cents."""
    return valid.select("src_order",
                        M.to_cents(F.col("unit_price")).alias("unit_price"),
                        M.to_cents(F.col("line_total")).alias("total_amount"))


def line_totals(valid: DataFrame) -> DataFrame:
    return valid.select("src_order", "line_total")


def fact_rows(numbered: DataFrame) -> DataFrame:
    """Fact columns of valid lines that already carry a ``transaction_id``."""
    return numbered.select(
        "transaction_id", "invoice_no", "customer_id", "stock_code", "quantity",
        M.to_cents(F.col("unit_price")).alias("unit_price"),
        M.to_cents(F.col("line_total")).alias("total_amount"),
        F.col("invoice_date").alias("transaction_date"))


def fact_transactions(valid: DataFrame, first_id: int = 0, rows: int | None = None, work: str | None = None) -> DataFrame:
    """One fact row per valid line, numbered TXN_<first_id>... in input order.

    Numbering moves and stores whole rows, so texts that only dimensions hold are left out before.
    """
    lines = valid.select("src_order", "invoice_no", "customer_id", "stock_code", "quantity", "unit_price", "line_total", "invoice_date")
    return fact_rows(ordering.transaction_ids(lines, first_id, rows=rows, work=work))
