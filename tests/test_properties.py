"""Properties on generated lines: Spark rules agree with plain SQL, loads keep every line."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import assert_same
from lines import FIELDS, SCHEMA
from tillroll.operators import line_rules_sql as L
from tillroll.operators import reports, validation
from tillroll.plans import load
from tillroll.sinks.warehouse import Warehouse

# Made-up field values, odd ones included on purpose.
POOLS = {
    "InvoiceNo": [None, "", "NA", "1001", " 1002 ", "C1003", "A1004\t", "x" * 21],
    "StockCode": [None, "a1", "B2 ", "post", "401234a\t", "NaN", "Y" * 21, "ÉCLAIR"],
    "Description": [None, "Red Mug", " red mug ", "CRÈME", "a,b \"c\"\nd", "nan"],
    "Quantity": [None, "", "6", "6.0", "+6", "2.5", "1,000", "abc", "0", "-3", "2147483648", "007"],
    "InvoiceDate": [None, "2021-01-04 07:01:00", "1/4/2021 7:01", "12/31/2021 23:59", "2023-02-30 10:00:00",
                    "13/1/2021 1:00", "TBD", " 2021-05-05 05:05:05 ", "2021-5-5 05:05:05"],
    "UnitPrice": [None, "2.55", "0.001", "1.005", "0", "-1", "$2.50", "1,250.00", "inf", "-Infinity",
                  "1e3", "99999999.995", "1e8", "NaN", "0.125"],
    "CustomerID": [None, "", "  ", "nan", "NA", "30123.0", "29999", "c" * 21, "guest"],
    "Country": [None, "", " ", "France", "United Kingdom ", "Unspecified", "Ísland", "Z" * 101],
}

line = st.tuples(*[st.sampled_from(POOLS[f]) for f in FIELDS])


@settings(max_examples=5, deadline=None)
@given(st.lists(line, min_size=1, max_size=60))
def test_rules_agree_with_sql_and_loads_keep_every_line(spark, rows):
    folder = tempfile.mkdtemp(prefix="tillroll-prop-")
    data = [(i * 3 + 1, "f.csv") + r for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "invoice_lines.parquet"))
    assert_same(validation.validate_rows(lines), folder, L.VALIDATE_ROWS_SQL)
    assert_same(validation.clean_lines(lines), folder, L.CLEAN_LINES_SQL)

    warehouse = Warehouse(spark, os.path.join(folder, "wh"))
    written = {r.output_name: r.rows_written for r in load.run_etl(spark, lines, warehouse).collect()}
    assert written["fact_transactions"] + written["quarantine"] == len(rows)
    if written["fact_transactions"]:
        fact = warehouse.read("fact_transactions")
        ids = sorted(int(r.transaction_id[4:]) for r in fact.collect())
        assert ids == list(range(len(ids)))
        total = reports.total_revenue(fact).collect()[0][0]
        by_month = sum(r.monthly_revenue for r in reports.monthly_revenue(fact).collect())
        customers = warehouse.read("dim_customers")
        by_customer = sum(r.total_spent for r in reports.customer_spend(fact, customers).collect())
        assert by_month == total and by_customer == total
