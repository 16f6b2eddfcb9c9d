"""The four warehouse reports as Spark SQL text over registered views.

The same reports exist as DataFrame functions in
``tillroll.operators.reports``; both go through Catalyst and give the same
plans' results. The SQL form is for analysts who keep their reports as text.
Views: ``fact_transactions``, ``dim_customers``, ``dim_products``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reports import folded
from tillroll.sinks.json_export import json_records

# Each month's revenue next to that of the month listed before it.
MONTHLY_REVENUE_GROWTH_SQL = """
WITH months AS (
    SELECT date_format(transaction_date, 'yyyy-MM') AS month, cast(sum(total_amount) AS decimal(20, 2)) AS monthly_revenue
    FROM fact_transactions GROUP BY month
), neighbours AS (
    SELECT month, monthly_revenue, lag(monthly_revenue) OVER (ORDER BY month) AS prev_month_revenue FROM months
)
SELECT *, round(100 * try_divide(double(monthly_revenue - prev_month_revenue), double(prev_month_revenue)), 6)
              AS growth_pct
FROM neighbours ORDER BY month
"""

# Lines are summed per account before they meet the dimension, so an account
# with very many lines joins as one row.
TOP_CUSTOMERS_SQL = """
WITH accounts AS (
    SELECT customer_id, sum(total_amount) AS spent, count(transaction_id) AS lines
    FROM fact_transactions GROUP BY 1
)
SELECT customer_id, country, cast(sum(spent) AS decimal(20, 2)) AS total_spent, sum(lines) AS total_orders
FROM accounts JOIN dim_customers USING (customer_id)
GROUP BY customer_id, country
ORDER BY total_spent DESC, customer_id, country NULLS LAST LIMIT 10
"""

# Descriptions are folded once per product, on the dimension's side of the join.
TOP_PRODUCTS_SQL = """
SELECT min(description) AS description, cast(sum(sold) AS decimal(20, 2)) AS revenue
FROM (SELECT stock_code, description, fold_text(description) AS same_text FROM dim_products) AS products
JOIN (SELECT stock_code, sum(total_amount) AS sold FROM fact_transactions GROUP BY stock_code) AS codes
USING (stock_code)
GROUP BY same_text
ORDER BY revenue DESC, description NULLS LAST LIMIT 10
"""

# How many rows of each table lack their key; unknown for a table without rows.
NULL_AUDIT_SQL = """
SELECT 'fact_transactions' AS table_name, count(*) AS total_rows, nullif(count(*), 0) - count(transaction_id) AS nulls
FROM fact_transactions
UNION ALL SELECT 'dim_customers', count(*), nullif(count(*), 0) - count(customer_id) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), nullif(count(*), 0) - count(stock_code) FROM dim_products
"""

REPORTS = {
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "null_audit": NULL_AUDIT_SQL,
}


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    spark.udf.register("fold_text", folded)


def run_report(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(REPORTS[name])


def sql_reports(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """All four reports, one JSON record per report row."""
    register_views(spark, tables)
    out = None
    for name in REPORTS:
        part = json_records(run_report(spark, name)).select(F.lit(name).alias("report"), "record")
        out = part if out is None else out.unionByName(part)
    return out
