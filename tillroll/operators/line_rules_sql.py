"""What the line-level rules return, stated as plain SQL (DuckDB dialect).

Each constant is a standalone query over a view ``invoice_lines`` and states
the result of the Spark function of the same name by other means: DuckDB's
own regular expressions, ``strptime`` and casts instead of Spark's. Tests run
both and compare. Names differ only by more than case on purpose, since SQL
names are case-insensitive.
"""

from __future__ import annotations

from tillroll.functions.cleaning import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# Python's str.strip() set: Unicode white space plus U+001C..U+001F.
_SPACE = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_STRIP = f"'^{_SPACE}+|{_SPACE}+$'"
_FIELDS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
           "CustomerID", "Country")


def _null_mapped(field: str) -> str:
    return f"CASE WHEN {field} IN ({_TOKENS}) THEN NULL ELSE {field} END AS m_{field}"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_STRIP}, '', 'g')"


def _fits_money(x: str) -> str:
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(10, 2))"


def _over_money(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND (isinf({x}) OR {_fits_money(x)} IS NULL))"


VALIDATED_LINES_CTE = f"""
mapped AS (
    SELECT src_order, {", ".join(_FIELDS)}, {", ".join(_null_mapped(f) for f in _FIELDS)}
    FROM invoice_lines
),
cleaned AS (
    SELECT *,
        {_strip("m_InvoiceNo")} AS invoice_no,
        {_strip("upper(m_StockCode)")} AS stock_code,
        {_strip("m_Description")} AS descr,
        {_strip("m_Quantity")} AS qty_text,
        {_strip("m_InvoiceDate")} AS date_text,
        {_strip("m_UnitPrice")} AS price_text,
        {_strip("upper(m_CustomerID)")} AS customer_key,
        {_strip("m_Country")} AS ctry
    FROM mapped
),
parsed AS (
    SELECT *,
        CASE WHEN customer_key IS NULL OR customer_key IN ('', 'NAN') THEN 'GUEST_USER'
             ELSE customer_key END AS customer_id,
        CASE WHEN regexp_full_match(qty_text, '[+-]?[0-9]+(\\.[0-9]+)?')
             THEN TRY_CAST(qty_text AS DOUBLE) END AS quantity_num,
        CASE WHEN regexp_full_match(price_text, '(?i)[+-]?(inf|infinity)')
                  THEN CASE WHEN price_text LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
             WHEN regexp_full_match(price_text, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(price_text AS DOUBLE) END AS price_num,
        CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
                  THEN try_strptime(date_text, '%m/%d/%Y %H:%M') END AS invoice_ts
    FROM cleaned
),
reasons AS (
    SELECT *,
        CASE WHEN qty_text IS NULL THEN 'missing'
             WHEN NOT regexp_full_match(qty_text, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'not_numeric'
             WHEN regexp_matches(qty_text, '\\.[0-9]*[1-9]') THEN 'not_integer'
             WHEN quantity_num <= 0 THEN 'not_positive'
             WHEN quantity_num > 2147483647 THEN 'out_of_range'
             ELSE 'ok' END AS quantity_reason,
        CASE WHEN price_text IS NULL THEN 'missing'
             WHEN price_num IS NULL THEN 'not_numeric'
             WHEN price_num <= 0 THEN 'not_positive'
             WHEN {_over_money("price_num")} THEN 'out_of_range'
             ELSE 'ok' END AS price_reason,
        CASE WHEN date_text IS NULL THEN 'missing'
             WHEN invoice_ts IS NULL THEN 'not_timestamp'
             ELSE 'ok' END AS date_reason,
        quantity_num * price_num AS line_total
    FROM parsed
),
limits AS (
    SELECT *,
        list_filter([
            CASE WHEN length(invoice_no) > 20 THEN 'InvoiceNo:too_long' END,
            CASE WHEN length(stock_code) > 20 THEN 'StockCode:too_long' END,
            CASE WHEN {_over_money("price_num")} OR {_over_money("line_total")}
                 THEN 'UnitPrice:out_of_range' END,
            CASE WHEN length(customer_id) > 20 THEN 'CustomerID:too_long' END,
            CASE WHEN length(ctry) > 100 THEN 'Country:too_long' END
        ], lambda x: x IS NOT NULL) AS violations
    FROM reasons
),
judged AS (
    SELECT *,
        concat_ws(';',
            CASE WHEN invoice_no IS NULL THEN 'InvoiceNo:missing'
                 WHEN list_contains(violations, 'InvoiceNo:too_long') THEN 'InvoiceNo:too_long' END,
            CASE WHEN stock_code IS NULL THEN 'StockCode:missing'
                 WHEN list_contains(violations, 'StockCode:too_long') THEN 'StockCode:too_long' END,
            CASE WHEN quantity_reason <> 'ok' THEN 'Quantity:' || quantity_reason END,
            CASE WHEN date_reason <> 'ok' THEN 'InvoiceDate:' || date_reason END,
            CASE WHEN price_reason <> 'ok' THEN 'UnitPrice:' || price_reason
                 WHEN list_contains(violations, 'UnitPrice:out_of_range') THEN 'UnitPrice:out_of_range' END,
            CASE WHEN list_contains(violations, 'CustomerID:too_long') THEN 'CustomerID:too_long' END,
            CASE WHEN ctry IS NULL THEN 'Country:missing'
                 WHEN list_contains(violations, 'Country:too_long') THEN 'Country:too_long' END
        ) AS error,
        CASE WHEN quantity_reason = 'ok' THEN CAST(quantity_num AS INTEGER) END AS qty
    FROM limits
),
valid AS (
    SELECT *,
        row_number() OVER (ORDER BY src_order) - 1 AS valid_position,
        {_fits_money("price_num")} AS unit_price_cents,
        {_fits_money("line_total")} AS total_cents
    FROM judged WHERE error = ''
)
"""


def _with(select: str) -> str:
    return f"WITH {VALIDATED_LINES_CTE}\n{select}"


MISSING_TO_NULL_SQL = _with(
    "SELECT src_order, " + ", ".join(f"m_{f} AS {f}" for f in _FIELDS) + " FROM mapped")

STRIP_STRINGS_SQL = _with("SELECT src_order, invoice_no, descr AS description, ctry AS country FROM cleaned")

UPPER_KEYS_SQL = _with("SELECT src_order, stock_code, customer_key FROM cleaned")

GUEST_CUSTOMER_SQL = _with("SELECT src_order, customer_id FROM parsed")

PARSE_INVOICE_DATE_SQL = _with("SELECT src_order, invoice_ts, date_reason AS date_status FROM reasons")

CHECK_REQUIRED_SQL = _with("""
SELECT src_order, list_filter([
    CASE WHEN m_InvoiceNo IS NULL THEN 'InvoiceNo' END,
    CASE WHEN m_StockCode IS NULL THEN 'StockCode' END,
    CASE WHEN m_InvoiceDate IS NULL THEN 'InvoiceDate' END,
    CASE WHEN m_Country IS NULL THEN 'Country' END], lambda x: x IS NOT NULL) AS missing
FROM mapped""")

CHECK_QUANTITY_SQL = _with("SELECT src_order, qty AS quantity, quantity_reason AS reason FROM judged")

CHECK_UNIT_PRICE_SQL = _with("SELECT src_order, price_num AS price, price_reason AS reason FROM reasons")

CHECK_STORAGE_LIMITS_SQL = _with("SELECT src_order, violations FROM limits WHERE len(violations) > 0")

CLEAN_LINES_SQL = _with("""
SELECT src_order, invoice_no, stock_code, descr AS description, quantity_num, invoice_ts, price_num,
       customer_id, ctry AS country
FROM parsed""")

VALIDATE_ROWS_SQL = _with("SELECT src_order, error FROM judged")

SPLIT_VALID_SQL = _with("""
SELECT src_order,
       CASE WHEN error = '' THEN 'valid' ELSE 'rejected' END AS status,
       CASE WHEN error = '' THEN invoice_no END AS invoice_no,
       CASE WHEN error = '' THEN stock_code END AS stock_code,
       CASE WHEN error = '' THEN descr END AS description,
       CASE WHEN error = '' THEN qty END AS quantity,
       CASE WHEN error = '' THEN invoice_ts END AS invoice_date,
       CASE WHEN error = '' THEN price_num END AS unit_price,
       CASE WHEN error = '' THEN customer_id END AS customer_id,
       CASE WHEN error = '' THEN ctry END AS country
FROM judged""")

QUARANTINE_RECORDS_SQL = _with("""
SELECT src_order AS "row", error,
       to_json({'InvoiceNo': InvoiceNo, 'StockCode': StockCode, 'Description': Description,
                'Quantity': Quantity, 'InvoiceDate': InvoiceDate, 'UnitPrice': UnitPrice,
                'CustomerID': CustomerID, 'Country': Country}) AS data
FROM judged WHERE error <> ''""")

VALIDATION_COUNTS_SQL = _with("""
SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE error = '') AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE error <> '') AS BIGINT) AS rejected_lines
FROM judged""")

QUALITY_PERCENTAGE_SQL = _with("""
SELECT valid_lines, rejected_lines,
       CASE WHEN valid_lines + rejected_lines = 0 THEN 0.0
            ELSE CAST(ROUND(CAST(valid_lines AS DECIMAL(38, 10)) / (valid_lines + rejected_lines) * 100, 2)
                      AS DOUBLE) END AS data_quality_percentage
FROM (SELECT CAST(count(*) FILTER (WHERE error = '') AS BIGINT) AS valid_lines,
             CAST(count(*) FILTER (WHERE error <> '') AS BIGINT) AS rejected_lines FROM judged) t""")

SOURCE_ROW_INDEX_SQL = """
SELECT src_order, CAST(row_number() OVER (ORDER BY src_order) - 1 AS BIGINT) AS row_index
FROM invoice_lines"""

TRANSACTION_ID_SQL = _with("SELECT src_order, 'TXN_' || CAST(valid_position AS VARCHAR) AS transaction_id FROM valid")

LINE_TOTAL_SQL = _with("SELECT src_order, line_total FROM valid")

MONEY_CAST_SQL = _with("SELECT src_order, unit_price_cents AS unit_price, total_cents AS total_amount FROM valid")

FACT_TRANSACTIONS_SQL = _with("""
SELECT 'TXN_' || CAST(valid_position AS VARCHAR) AS transaction_id, invoice_no, customer_id, stock_code,
       qty AS quantity, unit_price_cents AS unit_price, total_cents AS total_amount,
       invoice_ts AS transaction_date
FROM valid""")

# What the loads built from invoice_lines return.

STREAM_MONTHLY_REVENUE_SQL = _with("""
SELECT strftime(invoice_ts, '%Y-%m') AS month, CAST(sum(total_cents) AS DECIMAL(20, 2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM valid GROUP BY 1""")

STREAM_ERROR_COUNTS_SQL = _with("""
SELECT error, CAST(count(*) AS BIGINT) AS "rows" FROM judged WHERE error <> '' GROUP BY error""")

LOAD_OUTPUTS_SQL = _with("""
SELECT 'dim_customers' AS output_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS rows_written FROM valid
UNION ALL SELECT 'dim_products', CAST(count(DISTINCT stock_code) AS BIGINT) FROM valid
UNION ALL SELECT 'fact_transactions', CAST(count(*) AS BIGINT) FROM valid
UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM judged WHERE error <> ''""")

METRICS_FROM_RAW_SQL = _with("""
SELECT CAST(count(*) AS BIGINT) AS total_records_processed,
       CAST(count(*) FILTER (WHERE error = '') AS BIGINT) AS valid_records_loaded,
       CAST(count(*) FILTER (WHERE error <> '') AS BIGINT) AS invalid_records_rejected,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(round(CAST(count(*) FILTER (WHERE error = '') AS DECIMAL(38, 10)) / count(*) * 100, 2)
                      AS DOUBLE) END AS data_quality_percentage,
       (SELECT CAST(coalesce(sum(total_cents), 0) AS DOUBLE) FROM valid) AS total_revenue,
       (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM valid) AS total_customers,
       (SELECT CAST(count(DISTINCT stock_code) AS BIGINT) FROM valid) AS total_products,
       (SELECT CAST(coalesce(round(CAST(avg(total_cents) AS DECIMAL(38, 10)), 2), 0) AS DOUBLE) FROM valid)
           AS average_order_value,
       (SELECT CAST(coalesce(sum(qty), 0) AS BIGINT) FROM valid) AS total_items_sold
FROM judged""")


def _stored_counts() -> str:
    return """
stored AS (
    SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS n FROM warehouse_customers
    UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM warehouse_products
    UNION ALL SELECT 'fact_transactions', CAST(count(*) AS BIGINT) FROM warehouse_transactions
),
built AS (
    SELECT 'dim_customers' AS table_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS n FROM valid
    UNION ALL SELECT 'dim_products', CAST(count(DISTINCT stock_code) AS BIGINT) FROM valid
    UNION ALL SELECT 'fact_transactions', CAST(count(*) AS BIGINT) FROM valid
)"""


# Every file with the reason it is stopped for, if any; the lines of the others are loaded or rejected.
STRICT_LOAD_SQL = _with("""
SELECT file_name, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'stopped' END AS status, reason, lines,
       CASE WHEN reason IS NULL THEN good ELSE 0 END AS loaded_lines,
       CASE WHEN reason IS NULL THEN lines - good ELSE 0 END AS rejected_lines
FROM (
    SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE error = '') AS good,
           CASE WHEN bool_or(list_contains(string_split(error, ';'), 'InvoiceDate:not_timestamp')) THEN 'bad_date'
                WHEN bool_or(error <> '' AND regexp_replace(error, '[A-Za-z]+:(too_long|out_of_range);?', '', 'g') = '') THEN 'does_not_fit'
                WHEN count(*) FILTER (WHERE error = '') = 0 THEN 'no_valid_line' END AS reason
    FROM judged JOIN (SELECT src_order, file_name FROM invoice_lines) USING (src_order)
    GROUP BY file_name
)""")

# Rejected lines whose date and country can be read off the valid lines of their invoice.
RECOVER_REJECTS_SQL = _with("""
SELECT * FROM (
    SELECT j.src_order, j.error,
           CASE WHEN j.error NOT LIKE '%InvoiceDate:%' THEN j.invoice_ts
                WHEN (SELECT count(DISTINCT v.invoice_ts) FROM valid v WHERE v.invoice_no = j.invoice_no) = 1
                THEN (SELECT min(v.invoice_ts) FROM valid v WHERE v.invoice_no = j.invoice_no) END AS transaction_date,
           CASE WHEN j.error NOT LIKE '%Country:%' THEN j.ctry
                WHEN (SELECT count(DISTINCT lower(v.ctry)) FROM valid v WHERE v.invoice_no = j.invoice_no AND v.ctry <> '') = 1
                THEN (SELECT arg_min(v.ctry, v.src_order) FROM valid v WHERE v.invoice_no = j.invoice_no AND v.ctry <> '') END AS country
    FROM judged j
    WHERE j.error <> ''
      AND regexp_replace(j.error, '(InvoiceDate:(missing|not_timestamp)|Country:missing);?', '', 'g') = ''
) WHERE transaction_date IS NOT NULL AND country IS NOT NULL""")

FULL_REFRESH_SQL = f"WITH {VALIDATED_LINES_CTE},{_stored_counts()}" + """
SELECT s.table_name, s.n AS rows_before,
       CASE WHEN (SELECT count(*) FROM valid) > 0 THEN b.n ELSE s.n END AS rows_after
FROM stored s JOIN built b USING (table_name)"""

APPEND_TABLE_SQL = f"WITH {VALIDATED_LINES_CTE},{_stored_counts()}" + """
SELECT s.table_name, s.n AS rows_before, b.n AS rows_appended, s.n + b.n AS rows_after
FROM stored s JOIN built b USING (table_name)"""

INCREMENTAL_LOAD_SQL = f"WITH {VALIDATED_LINES_CTE},{_stored_counts()}," + """
added AS (
    SELECT 'dim_customers' AS table_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS n FROM valid
    WHERE customer_id NOT IN (SELECT customer_id FROM warehouse_customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'dim_products', CAST(count(DISTINCT stock_code) AS BIGINT) FROM valid
    WHERE stock_code NOT IN (SELECT stock_code FROM warehouse_products WHERE stock_code IS NOT NULL)
    UNION ALL SELECT 'fact_transactions', CAST(count(*) AS BIGINT) FROM valid
)
SELECT s.table_name, s.n AS rows_before, a.n AS rows_added, s.n + a.n AS rows_after
FROM stored s JOIN added a USING (table_name)
UNION ALL
SELECT 'quarantine', CAST(0 AS BIGINT), CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT)
FROM judged WHERE error <> ''"""

MERGE_DIMENSIONS_SQL = _with("""
SELECT 'customers' AS dimension, customer_id AS "key", country AS attribute, 'stored' AS origin
FROM warehouse_customers
UNION ALL
SELECT 'customers', customer_id, arg_min_null(ctry, src_order), 'new' FROM valid
WHERE customer_id NOT IN (SELECT customer_id FROM warehouse_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'products', stock_code, description, 'stored' FROM warehouse_products
UNION ALL
SELECT 'products', stock_code, arg_min_null(descr, src_order), 'new' FROM valid
WHERE stock_code NOT IN (SELECT stock_code FROM warehouse_products WHERE stock_code IS NOT NULL)
GROUP BY stock_code""")

CUSTOMER_HISTORY_SQL = _with("""
, placed AS (
    SELECT customer_id, ctry AS country, invoice_ts, src_order,
           lag(lower(ctry)) OVER (PARTITION BY customer_id ORDER BY invoice_ts, src_order) AS before
    FROM valid WHERE ctry <> '')
SELECT customer_id, row_number() OVER periods AS period, country, invoice_ts AS valid_from,
       lead(invoice_ts) OVER periods AS valid_to
FROM placed WHERE before IS DISTINCT FROM lower(country)
WINDOW periods AS (PARTITION BY customer_id ORDER BY invoice_ts, src_order)""")

LOAD_CORRECTIONS_SQL = "WITH invoice_lines AS (SELECT * FROM marketplace_lines)," + VALIDATED_LINES_CTE + """
, version AS (
    SELECT j.invoice_no, m.file_name, count(*) FILTER (j.error = '') AS lines,
           coalesce(sum(v.total_cents), 0) AS revenue,
           (SELECT min(f.src_order) FROM marketplace_lines f WHERE f.file_name = m.file_name) AS arrived
    FROM judged j JOIN marketplace_lines m USING (src_order) LEFT JOIN valid v USING (src_order)
    WHERE j.invoice_no IS NOT NULL GROUP BY j.invoice_no, m.file_name)
SELECT invoice_no, file_name, count(*) OVER (PARTITION BY invoice_no) AS versions, lines, revenue,
       lag(revenue) OVER (PARTITION BY invoice_no ORDER BY arrived) AS revenue_before
FROM version QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY arrived DESC) = 1"""
