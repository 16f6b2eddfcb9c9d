"""Every query with an independent SQL statement agrees with it on real tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from conftest import data_root
from tillroll.operators import line_rules_sql as L
from tillroll.operators import warehouse_sql as W
from tillroll.plans import jobs

CASES = {
    "missing_to_null": (jobs.missing_to_null, L.MISSING_TO_NULL_SQL, ()),
    "strip_strings": (jobs.strip_strings, L.STRIP_STRINGS_SQL, ()),
    "upper_keys": (jobs.upper_keys, L.UPPER_KEYS_SQL, ()),
    "guest_customer": (jobs.guest_customer, L.GUEST_CUSTOMER_SQL, ()),
    "parse_invoice_date": (jobs.parse_invoice_date, L.PARSE_INVOICE_DATE_SQL, ()),
    "check_required": (jobs.check_required, L.CHECK_REQUIRED_SQL, ()),
    "check_quantity": (jobs.check_quantity, L.CHECK_QUANTITY_SQL, ()),
    "check_unit_price": (jobs.check_unit_price, L.CHECK_UNIT_PRICE_SQL, ()),
    "check_storage_limits": (jobs.check_storage_limits, L.CHECK_STORAGE_LIMITS_SQL, ()),
    "clean_lines": (jobs.clean_lines, L.CLEAN_LINES_SQL, ()),
    "validate_rows": (jobs.validate_rows, L.VALIDATE_ROWS_SQL, ()),
    "split_valid": (jobs.split_valid, L.SPLIT_VALID_SQL, ()),
    "quarantine_records": (jobs.quarantine_records, L.QUARANTINE_RECORDS_SQL, (2,)),
    "validation_counts": (jobs.validation_counts, L.VALIDATION_COUNTS_SQL, ()),
    "quality_percentage": (jobs.quality_percentage, L.QUALITY_PERCENTAGE_SQL, ()),
    "source_row_index": (jobs.source_row_index, L.SOURCE_ROW_INDEX_SQL, ()),
    "transaction_id": (jobs.transaction_id, L.TRANSACTION_ID_SQL, ()),
    "line_total": (jobs.line_total, L.LINE_TOTAL_SQL, ()),
    "money_cast": (jobs.money_cast, L.MONEY_CAST_SQL, ()),
    "fact_transactions": (jobs.fact_transactions, L.FACT_TRANSACTIONS_SQL, ()),
    "monthly_revenue": (jobs.monthly_revenue, W.MONTHLY_REVENUE_SQL, ()),
    "monthly_revenue_growth": (jobs.monthly_revenue_growth, W.MONTHLY_REVENUE_GROWTH_SQL, ()),
    "customer_spend": (jobs.customer_spend, W.CUSTOMER_SPEND_SQL, ()),
    "top_customers": (jobs.top_customers, W.TOP_CUSTOMERS_SQL, ()),
    "product_revenue": (jobs.product_revenue, W.PRODUCT_REVENUE_SQL, ()),
    "top_products": (jobs.top_products, W.TOP_PRODUCTS_SQL, ()),
    "total_revenue": (jobs.total_revenue, W.TOTAL_REVENUE_SQL, ()),
    "average_order_value": (jobs.average_order_value, W.AVERAGE_ORDER_VALUE_SQL, ()),
    "total_items_sold": (jobs.total_items_sold, W.TOTAL_ITEMS_SOLD_SQL, ()),
    "table_counts": (jobs.table_counts, W.TABLE_COUNTS_SQL, ()),
    "null_audit": (jobs.null_audit, W.NULL_AUDIT_SQL, ()),
    "null_count": (jobs.null_count, W.NULL_COUNT_SQL, ()),
    "pk_duplicates": (jobs.pk_duplicates, W.PK_DUPLICATES_SQL, ()),
    "fk_orphans": (jobs.fk_orphans, W.FK_ORPHANS_SQL, ()),
    "warehouse_audit": (jobs.warehouse_audit, W.WAREHOUSE_AUDIT_SQL, ()),
    "error_distribution": (jobs.error_distribution, W.ERROR_DISTRIBUTION_SQL, ()),
    "revenue_reconciliation": (jobs.revenue_reconciliation, W.REVENUE_RECONCILIATION_SQL, ()),
    "load_metrics": (jobs.load_metrics, W.LOAD_METRICS_SQL, ()),
    "format_kpis": (jobs.format_kpis, W.FORMAT_KPIS_SQL, ()),
    "sanitize_values": (jobs.sanitize_values, W.SANITIZE_VALUES_SQL, ()),
    "run_etl": (jobs.run_etl, L.LOAD_OUTPUTS_SQL, ()),
    "metrics_from_raw": (jobs.metrics_from_raw, L.METRICS_FROM_RAW_SQL, ()),
    "strict_load": (jobs.strict_load, L.STRICT_LOAD_SQL, ()),
    "recover_rejects": (jobs.recover_rejects, L.RECOVER_REJECTS_SQL, ()),
    "publish_warehouse": (jobs.publish_warehouse, W.PUBLISHED_METRICS_SQL, ()),
    "full_refresh": (jobs.full_refresh, L.FULL_REFRESH_SQL, ()),
    "append_table": (jobs.append_table, L.APPEND_TABLE_SQL, ()),
    "incremental_load": (jobs.incremental_load, L.INCREMENTAL_LOAD_SQL, ()),
    "merge_dimensions": (jobs.merge_dimensions, L.MERGE_DIMENSIONS_SQL, ()),
    "clustered_fact": (jobs.clustered_fact, W.CLUSTERED_FACT_SQL, ()),
    "cohort_value": (jobs.cohort_value, W.COHORT_VALUE_SQL, ()),
    "resent_files": (jobs.resent_files, W.RESENT_FILES_SQL, ()),
    "customer_history": (jobs.customer_history, L.CUSTOMER_HISTORY_SQL, ()),
    "customer_segments": (jobs.customer_segments, W.CUSTOMER_SEGMENTS_SQL, ()),
    "bought_together": (jobs.bought_together, W.BOUGHT_TOGETHER_SQL, ()),
    "repair_warehouse": (jobs.repair_warehouse, W.REPAIR_WAREHOUSE_SQL, ()),
    "load_corrections": (jobs.load_corrections, L.LOAD_CORRECTIONS_SQL, ()),
    "write_quarantine": (jobs.write_quarantine, L.QUARANTINE_RECORDS_SQL, (2,)),
}

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql, json_columns = CASES[name]
    tables_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, tables_dir), tables_dir, sql, json_columns)
