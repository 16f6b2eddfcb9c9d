"""Reports over the warehouse tables.

Every report is a lazy DataFrame. The fact table is always reduced first:
it is aggregated by its join key (with a map-side partial aggregate) before it
meets a dimension. A customer that holds a large share of all lines therefore
costs one partial row per task, and the join afterwards sees one row per key.
Joins are exact-key inner joins, and a fact key matching k dimension rows
counts k times, as a plain SQL join does.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions import money as M
from tillroll.session import ship_by_value

ship_by_value(__name__)

TOP_N = 10


def month_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def _money_sum(c: Column) -> Column:
    return F.sum(c).cast(M.MONEY_SUM_TYPE)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Exact revenue per calendar month that has rows."""
    return (fact.groupBy(month_of(F.col("transaction_date")).alias("month"))
            .agg(_money_sum(F.col("total_amount")).alias("monthly_revenue")))


def growth_pct(current: Column, previous: Column) -> Column:
    """Percent change: exact difference, double division, six decimals; null on 0."""
    change = F.try_divide((current - previous).cast("double"), previous.cast("double")) * 100
    return F.when(previous != 0, F.round(change, 6))


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue with the previous listed month's revenue and the growth.

    The window sees one row per month, so its single partition is tiny.
    """
    monthly = monthly_revenue(fact)
    prev = F.lag("monthly_revenue").over(Window.orderBy("month"))
    return (monthly.withColumn("prev_month_revenue", prev)
            .withColumn("growth_pct", growth_pct(F.col("monthly_revenue"), F.col("prev_month_revenue")))
            .orderBy("month"))


def customer_spend(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime spend and line count per (customer, dimension country)."""
    per_key = (fact.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.sum("total_amount").alias("spent"), F.count(F.lit(1)).alias("lines")))
    dim = customers.select("customer_id", "country").where(F.col("customer_id").isNotNull())
    return (per_key.join(dim, "customer_id")
            .groupBy("customer_id", "country")
            .agg(_money_sum(F.col("spent")).alias("total_spent"),
                 F.sum("lines").cast("long").alias("total_orders")))


def top_customers(fact: DataFrame, customers: DataFrame, n: int = TOP_N) -> DataFrame:
    return (customer_spend(fact, customers)
            .orderBy(F.desc("total_spent"), F.asc("customer_id"), F.asc_nulls_last("country"))
            .limit(n))


def fold_text(text: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, then case folding."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).casefold()


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Arrow-batched ``fold_text``; applied to dimension rows only."""
    return texts.map(fold_text, na_action="ignore")


def product_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per description group, ignoring case and accents.

    The fold runs on the product dimension, never on fact rows.
    """
    per_code = (fact.where(F.col("stock_code").isNotNull())
                .groupBy("stock_code").agg(F.sum("total_amount").alias("revenue")))
    dim = (products.select("stock_code", "description").where(F.col("stock_code").isNotNull())
           .withColumn("_group", folded(F.col("description"))))
    return (per_code.join(dim, "stock_code")
            .groupBy("_group")
            .agg(F.min("description").alias("description"), _money_sum(F.col("revenue")).alias("revenue"))
            .drop("_group"))


def top_products(fact: DataFrame, products: DataFrame, n: int = TOP_N) -> DataFrame:
    return (product_revenue(fact, products)
            .orderBy(F.desc("revenue"), F.asc_nulls_last("description"))
            .limit(n))


def total_revenue(fact: DataFrame) -> DataFrame:
    return fact.agg(F.coalesce(_money_sum(F.col("total_amount")),
                               F.lit(0).cast(M.MONEY_SUM_TYPE)).alias("total_revenue"))


def average_order_value(fact: DataFrame) -> DataFrame:
    """Mean amount per fact row (a line, not an invoice); 0 on an empty table."""
    return fact.agg(F.coalesce(F.avg("total_amount").cast("decimal(14,6)"),
                               F.lit(0).cast("decimal(14,6)")).alias("average_order_value"))


def total_items_sold(fact: DataFrame) -> DataFrame:
    return fact.agg(F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long")
                    .alias("total_items_sold"))


def table_counts(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    def count(df, name):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
    return (count(fact, "fact_transactions").unionByName(count(customers, "dim_customers"))
            .unionByName(count(products, "dim_products")))


def _one_row(parts: dict[str, DataFrame], value_type: str) -> DataFrame:
    """One row with a column per named one-row, one-column frame (no join)."""
    tagged = None
    for name, df in parts.items():
        t = df.select(F.lit(name).alias("_name"), F.col(df.columns[0]).cast(value_type).alias("_value"))
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.agg(*[F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in parts])


def kpis(fact: DataFrame, customer_count: DataFrame, product_count: DataFrame,
         rejected_count: DataFrame | None) -> DataFrame:
    """The nine headline KPIs from one pass over the fact and one-row counts.

    The counts are frames with a single column ``n``. Without
    ``rejected_count`` no line was rejected.
    """
    parts = fact.agg(F.count(F.lit(1)).alias("valid"), F.sum("total_amount").alias("revenue"),
                     F.sum(F.col("quantity").cast("long")).alias("items"))
    counts = {"customers": customer_count, "products": product_count, "rejected": rejected_count}
    for name, count in counts.items():
        if count is not None:
            parts = parts.unionByName(count.select(F.col("n").cast("long").alias(name)), allowMissingColumns=True)
    if rejected_count is None:
        parts = parts.withColumn("rejected", F.lit(0).cast("long"))
    row = parts.agg(*[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in parts.columns])
    processed = F.col("valid") + F.col("rejected")
    return row.select(
        processed.alias("total_records_processed"),
        F.col("valid").alias("valid_records_loaded"),
        F.col("rejected").alias("invalid_records_rejected"),
        M.percent(F.col("valid"), processed).alias("data_quality_percentage"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("customers").alias("total_customers"),
        F.col("products").alias("total_products"),
        M.mean_money(F.col("revenue"), F.col("valid")).alias("average_order_value"),
        F.col("items").alias("total_items_sold"))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def load_metrics(fact: DataFrame, customers: DataFrame, products: DataFrame,
                 rejected: DataFrame | None) -> DataFrame:
    """KPIs of stored tables: every stored row counts, repeats and null keys included.

    ``rejected`` is None where no quarantine was ever written.
    """
    return kpis(fact, row_count(customers), row_count(products), None if rejected is None else row_count(rejected))


def format_kpis(metrics: DataFrame) -> DataFrame:
    """Display text: thousands separators, '$' money with 2 decimals, '%' quality."""
    def count(name):
        return F.format_number(F.col(name), 0).alias(name)

    def dollars(name):
        return F.concat(F.lit("$"), F.format_number(F.col(name), 2)).alias(name)

    pct = F.when(F.col("total_records_processed") == 0, F.lit("0%")).otherwise(
        F.concat(F.col("data_quality_percentage").cast("string"), F.lit("%")))
    return metrics.select(
        count("total_records_processed"), count("valid_records_loaded"),
        count("invalid_records_rejected"), pct.alias("data_quality_percentage"),
        dollars("total_revenue"), count("total_customers"), count("total_products"),
        dollars("average_order_value"), count("total_items_sold"))


def sanitize_values(fact: DataFrame) -> DataFrame:
    """JSON-safe fact rows: plain numbers, NaN/infinity as null, ISO timestamps."""
    return fact.select(
        "transaction_id", "invoice_no", "customer_id", "stock_code", "quantity",
        M.finite_or_null(F.col("unit_price")).alias("unit_price"),
        M.finite_or_null(F.col("total_amount")).alias("total_amount"),
        F.date_format("transaction_date", "yyyy-MM-dd'T'HH:mm:ss").alias("transaction_date"))


def revenue_reconciliation(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each breakdown's total against the grand total, with the gap."""
    wide = "decimal(38,2)"

    def total(df, col):
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast(wide).alias("t"))

    row = _one_row({
        "month": total(monthly_revenue(fact), "monthly_revenue"),
        "customer": total(customer_spend(fact, customers), "total_spent"),
        "product": total(product_revenue(fact, products), "revenue"),
        "grand": total(fact, "total_amount"),
    }, wide)
    rows = F.array(*[F.struct(F.lit(name).alias("breakdown"), F.col(name).alias("breakdown_total"),
                              F.col("grand").alias("grand_total"))
                     for name in ("month", "customer", "product")])
    return (row.select(F.inline(rows))
            .withColumn("difference", (F.col("grand_total") - F.col("breakdown_total")).cast(wide)))
