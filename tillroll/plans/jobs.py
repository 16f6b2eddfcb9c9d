"""Table-level jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each reads its input tables
from ``tables_dir`` and returns a lazy DataFrame; jobs that write do so under
a fresh folder in the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, customers, deliveries, dimensions, ordering, quality, reports, returns, star, validation
from tillroll.plans import corrections, load, recovery, repair
from tillroll.plans import strict_load as strict
from tillroll.plans import sql_reports as sql_text_reports
from tillroll.session import materialize, new_work_dir
from tillroll.sinks import catalog, clustered, json_export
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import quarantine
from tillroll.sources import tables as T


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.spread(T.load(spark, tables_dir, T.INVOICE_LINES))


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_lines(_lines(spark, tables_dir))


def _fact(spark, tables_dir):
    return T.load(spark, tables_dir, T.STORED_TRANSACTIONS)


def _customers(spark, tables_dir):
    return T.load(spark, tables_dir, T.STORED_CUSTOMERS)


def _products(spark, tables_dir):
    return T.load(spark, tables_dir, T.STORED_PRODUCTS)


def _rejects(spark, tables_dir):
    return T.load(spark, tables_dir, T.STORED_REJECTS)


# Line-level rules over invoice_lines.

def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.clean_lines(_lines(spark, tables_dir))


def missing_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.missing_to_null(_lines(spark, tables_dir))


def guest_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.guest_customer(_lines(spark, tables_dir))


def parse_invoice_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.parse_invoice_date(_lines(spark, tables_dir))


def upper_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.upper_keys(_lines(spark, tables_dir))


def strip_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.strip_strings(_lines(spark, tables_dir))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_required(_lines(spark, tables_dir))


def check_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_quantity(_lines(spark, tables_dir))


def check_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_unit_price(_lines(spark, tables_dir))


def check_storage_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = load.stage_lines(spark, _lines(spark, tables_dir), new_work_dir(spark, "stage"), keep=["violations"])
    return staged.where(F.size("violations") > 0).select("src_order", "violations")


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_rows(_lines(spark, tables_dir))


def split_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.split_valid(_validated(spark, tables_dir))


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.quarantine_records(_staged(spark, tables_dir))


def validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validation_counts(_validated(spark, tables_dir))


def quality_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.quality_percentage(_validated(spark, tables_dir))


def custom_field_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation with two house rules added to the built-in ones.

    Descriptions get inner runs of blanks collapsed, and a country written as
    'Unspecified' (any case) is rejected as ``Country:unspecified``.
    """
    rules = [
        validation.FieldRule("Description", clean=lambda c: F.regexp_replace(c, " {2,}", " ")),
        validation.FieldRule("Country", reason="unspecified",
                             check=lambda c: F.lower(c) != F.lit("unspecified")),
    ]
    staged = load.stage_lines(spark, _lines(spark, tables_dir), new_work_dir(spark, "stage"), rules)
    return staged.select("src_order", "description", "error")


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated lines written once to the shared work folder, then read back.

    Jobs that filter on the validation result read this table, so the rules
    run once and the filter cannot be pushed into them.
    """
    return load.stage_lines(spark, _lines(spark, tables_dir), new_work_dir(spark, "stage"))


def _valid(spark, tables_dir):
    return validation.valid_lines(_staged(spark, tables_dir))


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.line_totals(_valid(spark, tables_dir))


def money_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.money_columns(_valid(spark, tables_dir))


def source_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.source_row_index(_lines(spark, tables_dir))


def transaction_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _valid(spark, tables_dir).select("src_order")
    return ordering.transaction_ids(valid).select("src_order", "transaction_id")


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_transactions(_valid(spark, tables_dir))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customers(_valid(spark, tables_dir))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_products(_valid(spark, tables_dir))


def approx_total_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer keys (1% target error)."""
    valid = _valid(spark, tables_dir)
    return valid.agg(F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("customers_estimate"))


# Reports and audits over the stored warehouse tables.

def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue(_fact(spark, tables_dir))


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_growth(_fact(spark, tables_dir))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_spend(_fact(spark, tables_dir), _customers(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(_fact(spark, tables_dir), _customers(spark, tables_dir))


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_revenue(_fact(spark, tables_dir), _products(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(_fact(spark, tables_dir), _products(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_revenue(_fact(spark, tables_dir))


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_order_value(_fact(spark, tables_dir))


def total_items_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_items_sold(_fact(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.table_counts(_fact(spark, tables_dir), _customers(spark, tables_dir),
                                _products(spark, tables_dir))


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_metrics(_fact(spark, tables_dir), _customers(spark, tables_dir),
                                _products(spark, tables_dir), _rejects(spark, tables_dir))


def format_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.format_kpis(load_metrics(spark, tables_dir))


def sanitize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sanitize_values(_fact(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_reconciliation(_fact(spark, tables_dir), _customers(spark, tables_dir),
                                          _products(spark, tables_dir))


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_audit(T.stored_warehouse(spark, tables_dir))


def null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [quality.null_counts(T.load(spark, tables_dir, name), name)
             for name in (T.STORED_TRANSACTIONS, T.STORED_CUSTOMERS, T.STORED_PRODUCTS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def pk_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.pk_duplicates(T.stored_warehouse(spark, tables_dir))


def fk_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fk_orphans(_fact(spark, tables_dir), _customers(spark, tables_dir),
                              _products(spark, tables_dir))


def warehouse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.warehouse_audit(_customers(spark, tables_dir), _products(spark, tables_dir),
                                   _fact(spark, tables_dir))


def error_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.error_distribution(_rejects(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_report(_rejects(spark, tables_dir))


# Jobs that write. Each builds its warehouse in a fresh folder of the shared
# work root; jobs over an existing warehouse first copy the stored tables in.

def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


def _stored_copy(spark: SparkSession, tables_dir: str) -> Warehouse:
    warehouse = _fresh_warehouse(spark)
    warehouse.seed(T.stored_warehouse(spark, tables_dir))
    return warehouse


def run_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.run_etl(spark, _lines(spark, tables_dir), _fresh_warehouse(spark))


def strict_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict.strict_load(spark, _lines(spark, tables_dir), _fresh_warehouse(spark))


def recover_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery.recover_rejects(spark, _lines(spark, tables_dir), _fresh_warehouse(spark))


def publish_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored tables as named tables, whose files live in the SQL warehouse folder."""
    named = Warehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/published-{catalog.DATABASE}")
    return catalog.publish_warehouse(named, T.stored_warehouse(spark, tables_dir))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.full_refresh(spark, _lines(spark, tables_dir), _stored_copy(spark, tables_dir))


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.append_table(spark, _lines(spark, tables_dir), _stored_copy(spark, tables_dir))


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.incremental_load(spark, _lines(spark, tables_dir), _stored_copy(spark, tables_dir))


def metrics_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.metrics_from_raw(spark, _lines(spark, tables_dir), _fresh_warehouse(spark))


def merge_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new keys into copies of the stored dimensions and write them in place."""
    warehouse = _stored_copy(spark, tables_dir)
    merged = dimensions.merge_dimensions(warehouse.read("dim_customers"), warehouse.read("dim_products"),
                                         _valid(spark, tables_dir))
    # The merged rows are checkpointed first: they are written over the very
    # files they were read from.
    merged = materialize(merged)
    warehouse.write("dim_customers", dimensions.as_table(merged, "customers", "customer_id", "country"),
                    "overwrite")
    warehouse.write("dim_products", dimensions.as_table(merged, "products", "stock_code", "description"),
                    "overwrite")
    return merged.select("dimension", "key", "attribute", "origin")


def clustered_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "clustered-fact")
    clustered.write_clustered_fact(_fact(spark, tables_dir), path)
    return clustered.read_clustered_fact(spark, path)


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, customers = _fact(spark, tables_dir), _customers(spark, tables_dir)
    path = new_work_dir(spark, "json-export")
    json_export.export_json({"monthly_revenue": reports.monthly_revenue_growth(fact),
                             "top_customers": reports.top_customers(fact, customers)}, path)
    return json_export.read_exported(spark, path)


def write_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "quarantine")
    quarantine.write_quarantine(validation.quarantine_records(_staged(spark, tables_dir)), path)
    return quarantine.read_quarantine(spark, path)


def sql_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_text_reports.sql_reports(spark, T.stored_warehouse(spark, tables_dir))


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_lines_report(_lines(spark, tables_dir))


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.net_revenue(_lines(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.resent_files(T.load(spark, tables_dir, T.MARKETPLACE_LINES))


def cohort_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_value(_fact(spark, tables_dir))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history as a table of its own and read it back."""
    path = new_work_dir(spark, "customer-history")
    customers.customer_history(_valid(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_segments(_fact(spark, tables_dir), new_work_dir(spark, "segments"))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together(_fact(spark, tables_dir), new_work_dir(spark, "baskets"))


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "returns")
    staged = load.stage_lines(spark, _lines(spark, tables_dir), f"{work}/staged", keep=["quantity_num"])
    return returns.match_returns(staged, work)


def load_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    deliveries_so_far = T.spread(T.load(spark, tables_dir, T.MARKETPLACE_LINES))
    return corrections.load_corrections(spark, deliveries_so_far, _fresh_warehouse(spark))


def repair_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mend a copy of the stored tables."""
    return repair.repair_warehouse(_stored_copy(spark, tables_dir))
