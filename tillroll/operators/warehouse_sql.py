"""What the warehouse reports and audits return, as plain SQL (DuckDB dialect).

Each constant is a standalone query over the views ``warehouse_transactions``,
``warehouse_customers``, ``warehouse_products`` and ``rejected_lines``, and
states the result of the Spark function of the same name. The queries join
first and aggregate afterwards, the plain way; the Spark functions
pre-aggregate the fact before joining, so agreement also checks that rewrite.
"""

from __future__ import annotations

MONTHLY_REVENUE_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS monthly_revenue
FROM warehouse_transactions GROUP BY 1"""

MONTHLY_REVENUE_GROWTH_SQL = """
SELECT month, monthly_revenue, prev_month_revenue,
       CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL
            ELSE round(CAST(monthly_revenue - prev_month_revenue AS DOUBLE)
                       / CAST(prev_month_revenue AS DOUBLE) * 100, 6) END AS growth_pct
FROM (
    SELECT month, monthly_revenue, lag(monthly_revenue) OVER (ORDER BY month) AS prev_month_revenue
    FROM (SELECT strftime(transaction_date, '%Y-%m') AS month,
                 CAST(sum(total_amount) AS DECIMAL(20, 2)) AS monthly_revenue
          FROM warehouse_transactions GROUP BY 1) m
) t ORDER BY month"""

CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, c.country, CAST(sum(f.total_amount) AS DECIMAL(20, 2)) AS total_spent,
       CAST(count(*) AS BIGINT) AS total_orders
FROM warehouse_transactions f JOIN warehouse_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2"""

TOP_CUSTOMERS_SQL = CUSTOMER_SPEND_SQL + """
ORDER BY total_spent DESC, customer_id ASC, country ASC NULLS LAST LIMIT 10"""

PRODUCT_REVENUE_SQL = """
SELECT min(p.description) AS description, CAST(sum(f.total_amount) AS DECIMAL(20, 2)) AS revenue
FROM warehouse_transactions f JOIN warehouse_products p ON f.stock_code = p.stock_code
GROUP BY lower(strip_accents(p.description))"""

TOP_PRODUCTS_SQL = PRODUCT_REVENUE_SQL + """
ORDER BY revenue DESC, description ASC NULLS LAST LIMIT 10"""

TOTAL_REVENUE_SQL = """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS total_revenue FROM warehouse_transactions"""

AVERAGE_ORDER_VALUE_SQL = """
SELECT CAST(coalesce(round(sum(CAST(total_amount AS DECIMAL(38, 6))) / count(*), 6), 0) AS DECIMAL(14, 6))
       AS average_order_value
FROM warehouse_transactions"""

TOTAL_ITEMS_SOLD_SQL = """
SELECT CAST(coalesce(sum(CAST(quantity AS BIGINT)), 0) AS BIGINT) AS total_items_sold FROM warehouse_transactions"""

TABLE_COUNTS_SQL = """
SELECT 'fact_transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM warehouse_transactions
UNION ALL SELECT 'dim_customers', CAST(count(*) AS BIGINT) FROM warehouse_customers
UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM warehouse_products"""

NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS total_rows, nullif(count(*), 0) - count({key}) AS nulls FROM {table}"
    for name, key, table in (("fact_transactions", "transaction_id", "warehouse_transactions"),
                             ("dim_customers", "customer_id", "warehouse_customers"),
                             ("dim_products", "stock_code", "warehouse_products")))

_COLUMNS = {
    "warehouse_transactions": ("transaction_id", "invoice_no", "customer_id", "stock_code", "quantity",
                               "unit_price", "total_amount", "transaction_date"),
    "warehouse_customers": ("customer_id", "country", "created_at"),
    "warehouse_products": ("stock_code", "description", "created_at"),
}

NULL_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(sum(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls FROM {table}"
    for table, columns in _COLUMNS.items() for column in columns)

PK_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {key} AS key_value, CAST(count(*) AS BIGINT) AS \"rows\" FROM {table} "
    f"GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
    for name, table, key in (("dim_customers", "warehouse_customers", "customer_id"),
                             ("dim_products", "warehouse_products", "stock_code"),
                             ("fact_transactions", "warehouse_transactions", "transaction_id")))

FK_ORPHANS_SQL = """
SELECT transaction_id, 'customer_id' AS key_name, customer_id AS key_value FROM warehouse_transactions f
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM warehouse_customers c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT transaction_id, 'stock_code', stock_code FROM warehouse_transactions f
WHERE stock_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM warehouse_products p WHERE p.stock_code = f.stock_code)"""

_REPEATED = """(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM
    (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1) r)"""

WAREHOUSE_AUDIT_SQL = f"""
SELECT * FROM (VALUES
 ('dim_customers', 'null_key', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_customers WHERE customer_id IS NULL)),
 ('dim_customers', 'repeated_key', {_REPEATED.format(table="warehouse_customers", key="customer_id")}),
 ('dim_customers', 'not_null_violation', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_customers WHERE country IS NULL)),
 ('dim_customers', 'too_long', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_customers
     WHERE length(customer_id) > 20 OR length(country) > 100)),
 ('dim_products', 'null_key', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_products WHERE stock_code IS NULL)),
 ('dim_products', 'repeated_key', {_REPEATED.format(table="warehouse_products", key="stock_code")}),
 ('dim_products', 'too_long', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_products WHERE length(stock_code) > 20)),
 ('fact_transactions', 'null_key', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_transactions WHERE transaction_id IS NULL)),
 ('fact_transactions', 'repeated_key', {_REPEATED.format(table="warehouse_transactions", key="transaction_id")}),
 ('fact_transactions', 'not_null_violation', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_transactions
     WHERE invoice_no IS NULL OR quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL
        OR transaction_date IS NULL)),
 ('fact_transactions', 'too_long', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_transactions
     WHERE length(transaction_id) > 50 OR length(invoice_no) > 20 OR length(customer_id) > 20
        OR length(stock_code) > 20)),
 ('fact_transactions', 'orphan_customer', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_transactions f
     WHERE customer_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM warehouse_customers c WHERE c.customer_id = f.customer_id))),
 ('fact_transactions', 'orphan_product', (SELECT CAST(count(*) AS BIGINT) FROM warehouse_transactions f
     WHERE stock_code IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM warehouse_products p WHERE p.stock_code = f.stock_code)))
) AS t(table_name, check_name, failing_rows)"""

ERROR_DISTRIBUTION_SQL = """
SELECT error, CAST(count(*) AS BIGINT) AS "rows" FROM rejected_lines GROUP BY error
ORDER BY "rows" DESC, error ASC"""

REVENUE_RECONCILIATION_SQL = f"""
WITH grand AS (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 2)) AS g FROM warehouse_transactions),
parts AS (
    SELECT 'month' AS breakdown, CAST(coalesce(sum(monthly_revenue), 0) AS DECIMAL(38, 2)) AS b
    FROM ({MONTHLY_REVENUE_SQL}) m
    UNION ALL SELECT 'customer', CAST(coalesce(sum(total_spent), 0) AS DECIMAL(38, 2)) FROM ({CUSTOMER_SPEND_SQL}) c
    UNION ALL SELECT 'product', CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) FROM ({PRODUCT_REVENUE_SQL}) p
)
SELECT breakdown, b AS breakdown_total, g AS grand_total, CAST(g - b AS DECIMAL(38, 2)) AS difference
FROM parts, grand"""

LOAD_METRICS_SQL = """
WITH f AS (SELECT count(*) AS valid, sum(total_amount) AS revenue, avg(total_amount) AS mean,
                  sum(CAST(quantity AS BIGINT)) AS items FROM warehouse_transactions),
r AS (SELECT count(*) AS rejected FROM rejected_lines)
SELECT CAST(valid + rejected AS BIGINT) AS total_records_processed,
       CAST(valid AS BIGINT) AS valid_records_loaded,
       CAST(rejected AS BIGINT) AS invalid_records_rejected,
       CASE WHEN valid + rejected = 0 THEN 0.0
            ELSE CAST(round(CAST(valid AS DECIMAL(38, 10)) / (valid + rejected) * 100, 2) AS DOUBLE) END
            AS data_quality_percentage,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS total_revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM warehouse_customers) AS total_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM warehouse_products) AS total_products,
       CAST(coalesce(round(CAST(mean AS DECIMAL(38, 10)), 2), 0) AS DOUBLE) AS average_order_value,
       CAST(coalesce(items, 0) AS BIGINT) AS total_items_sold
FROM f, r"""

FORMAT_KPIS_SQL = f"""
SELECT format('{{:,}}', total_records_processed) AS total_records_processed,
       format('{{:,}}', valid_records_loaded) AS valid_records_loaded,
       format('{{:,}}', invalid_records_rejected) AS invalid_records_rejected,
       CASE WHEN total_records_processed = 0 THEN '0%'
            ELSE CAST(data_quality_percentage AS VARCHAR) || '%' END AS data_quality_percentage,
       '$' || format('{{:,.2f}}', total_revenue) AS total_revenue,
       format('{{:,}}', total_customers) AS total_customers,
       format('{{:,}}', total_products) AS total_products,
       '$' || format('{{:,.2f}}', average_order_value) AS average_order_value,
       format('{{:,}}', total_items_sold) AS total_items_sold
FROM ({LOAD_METRICS_SQL}) m"""

# The same figures where no quarantine was written.
PUBLISHED_METRICS_SQL = f"WITH rejected_lines AS (SELECT 1 WHERE false) SELECT * FROM ({LOAD_METRICS_SQL}) AS metrics"

SANITIZE_VALUES_SQL = """
SELECT transaction_id, invoice_no, customer_id, stock_code, quantity,
       CAST(unit_price AS DOUBLE) AS unit_price, CAST(total_amount AS DOUBLE) AS total_amount,
       strftime(transaction_date, '%Y-%m-%dT%H:%M:%S') AS transaction_date
FROM warehouse_transactions"""

CLUSTERED_FACT_SQL = """
SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM warehouse_transactions"""

READ_QUARANTINE_SQL = """SELECT "row", error, data FROM rejected_lines"""

COHORT_VALUE_SQL = """
WITH spent AS (
    SELECT customer_id, date_trunc('month', transaction_date) AS month, total_amount,
           date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM warehouse_transactions WHERE customer_id IS NOT NULL),
months AS (
    SELECT cohort, date_diff('month', cohort, month) AS months_since,
           count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue
    FROM spent GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, customers, revenue,
       sum(revenue) OVER (PARTITION BY cohort ORDER BY months_since) AS revenue_to_date
FROM months"""

RESENT_FILES_SQL = """
WITH line AS (
    SELECT file_name, src_order, to_json({'a': InvoiceNo, 'b': StockCode, 'c': Description, 'd': Quantity,
                                          'e': InvoiceDate, 'f': UnitPrice, 'g': CustomerID, 'h': Country})::VARCHAR AS content
    FROM marketplace_lines),
files AS (
    SELECT file_name, min(src_order) AS arrived, count(*) AS lines, md5(string_agg(content, chr(10) ORDER BY content)) AS content
    FROM line GROUP BY file_name),
named AS (SELECT *, first(file_name) OVER (PARTITION BY content ORDER BY arrived) AS original_file FROM files)
SELECT file_name, original_file, lines FROM named WHERE file_name <> original_file"""

CUSTOMER_SEGMENTS_SQL = """
WITH measured AS (
    SELECT customer_id, date_diff('day', max(transaction_date), max(max(transaction_date)) OVER ()) AS recency_days,
           count(DISTINCT invoice_no) AS invoices, sum(total_amount) AS spent
    FROM warehouse_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS spend_score
FROM measured"""

BOUGHT_TOGETHER_SQL = """
WITH basket AS (
    SELECT DISTINCT invoice_no, stock_code FROM warehouse_transactions
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
pair AS (
    SELECT a.stock_code, b.stock_code AS other_code, count(*) AS together
    FROM basket a JOIN basket b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL)
SELECT stock_code, row_number() OVER best AS position, other_code, together,
       together / (SELECT count(*) FROM basket WHERE basket.stock_code = pair.stock_code) AS share
FROM pair WINDOW best AS (PARTITION BY stock_code ORDER BY together DESC, other_code) QUALIFY position <= 10"""

REPAIR_WAREHOUSE_SQL = """
WITH customers AS (
    SELECT *, customer_id IS NULL OR country IS NULL OR length(customer_id) > 20 OR coalesce(length(country) > 100, false) AS broken
    FROM warehouse_customers),
products AS (
    SELECT *, stock_code IS NULL OR length(stock_code) > 20 AS broken FROM warehouse_products),
facts AS (
    SELECT *, transaction_id IS NULL OR invoice_no IS NULL OR quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL
              OR transaction_date IS NULL OR length(transaction_id) > 50 OR length(invoice_no) > 20
              OR coalesce(length(customer_id) > 20, false) OR coalesce(length(stock_code) > 20, false) AS broken
    FROM warehouse_transactions),
good_facts AS (
    SELECT * FROM facts WHERE NOT broken
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, invoice_no, customer_id NULLS LAST,
                               stock_code NULLS LAST, quantity, unit_price, total_amount) = 1),
change AS (
    SELECT 'dim_customers' AS table_name, customer_id AS "key", 'broken' AS change, count(*) AS "rows"
    FROM customers WHERE broken GROUP BY ALL
    UNION ALL SELECT 'dim_products', stock_code, 'broken', count(*) FROM products WHERE broken GROUP BY ALL
    UNION ALL SELECT 'fact_transactions', transaction_id, 'broken', count(*) FROM facts WHERE broken GROUP BY ALL
    UNION ALL SELECT 'dim_customers', customer_id, 'repeated', count(*) - 1 FROM customers WHERE NOT broken GROUP BY ALL
    UNION ALL SELECT 'dim_products', stock_code, 'repeated', count(*) - 1 FROM products WHERE NOT broken GROUP BY ALL
    UNION ALL SELECT 'fact_transactions', transaction_id, 'repeated', count(*) - 1 FROM facts WHERE NOT broken GROUP BY ALL
    UNION ALL SELECT DISTINCT 'dim_customers', customer_id, 'added', 1 FROM good_facts
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE NOT broken)
    UNION ALL SELECT DISTINCT 'dim_products', stock_code, 'added', 1 FROM good_facts
    WHERE stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM products WHERE NOT broken))
SELECT * FROM change WHERE "rows" > 0"""
