"""The SQL-text reports equal the DataFrame reports on the same tables."""

from __future__ import annotations

import os

from compare import normalized
from conftest import data_root
from tillroll.operators import quality, reports
from tillroll.plans import sql_reports
from tillroll.sources import tables


def test_sql_text_reports_equal_dataframe_reports(spark):
    folder = os.path.join(data_root(), "odd")
    stored = tables.stored_warehouse(spark, folder)
    sql_reports.register_views(spark, stored)
    fact, customers, products = stored["fact_transactions"], stored["dim_customers"], stored["dim_products"]
    expected = {
        "monthly_revenue_growth": reports.monthly_revenue_growth(fact),
        "top_customers": reports.top_customers(fact, customers),
        "top_products": reports.top_products(fact, products),
        "null_audit": quality.null_audit(stored),
    }
    for name, df in expected.items():
        got = sql_reports.run_report(spark, name)
        assert got.columns == df.columns, name
        assert normalized(got.collect()) == normalized(df.collect()), name
