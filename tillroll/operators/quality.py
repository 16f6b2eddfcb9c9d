"""Data-quality audits of the warehouse tables and the quarantine.

Parquet tables do not enforce keys, NOT NULL or column widths, so these
audits find what a relational store would have refused: null and repeated
keys, over-long values, and fact rows whose key has no dimension row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each warehouse table with its key column, under its warehouse name.
TABLE_KEYS = (("dim_customers", "customer_id"), ("dim_products", "stock_code"),
              ("fact_transactions", "transaction_id"))


def null_flag_sum(c: Column) -> Column:
    """Null-value count that is itself null on an empty table."""
    return F.sum(F.when(c.isNull(), 1).otherwise(0)).cast("long")


def null_count(df: DataFrame, table_name: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_rows"), null_flag_sum(F.col(column)).alias("nulls")) \
             .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                     "total_rows", "nulls")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``null_count`` for every column of a table, from a single pass."""
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        null_flag_sum(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return (wide.select("total_rows", F.explode(pairs).alias("p"))
            .select(F.lit(table_name).alias("table_name"), "p.column_name", "total_rows", "p.nulls"))


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and null-key count of each warehouse table, stacked."""
    parts = [null_count(tables[name], name, key).drop("column_name") for name, key in TABLE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pk_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, plus the null key when present."""
    out = None
    for name, key in TABLE_KEYS:
        part = (tables[name].groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .where((F.col("rows") > 1) | F.col("key_value").isNull())
                .select(F.lit(name).alias("table_name"), "key_value", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def _dim_keys(dim: DataFrame, key: str) -> DataFrame:
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def fk_orphans(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose non-null key has no exactly equal dimension key.

    Keys are compared once each, so one that many rows hold isn't compared
    row by row; then only the rows of missing keys are fetched.
    """
    def orphans(key, dim):
        missing = _dim_keys(fact, key).join(_dim_keys(dim, key), key, "left_anti")
        return (fact.join(missing, key, "left_semi")
                .select("transaction_id", F.lit(key).alias("key_name"), F.col(key).alias("key_value")))
    return orphans("customer_id", customers).unionByName(orphans("stock_code", products))


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null key occurs more than once (counted over all its rows)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
            .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("long").alias("n")))


def _longer(c: str, width: int) -> Column:
    return F.char_length(F.col(c)) > width


def row_faults() -> dict[str, dict[str, Column]]:
    """For each warehouse table, what a row can break by itself: a condition for each check."""
    no_value = F.lit(False)
    for c in ("invoice_no", "quantity", "unit_price", "total_amount", "transaction_date"):
        no_value = no_value | F.col(c).isNull()
    return {
        "dim_customers": {
            "null_key": F.col("customer_id").isNull(),
            "not_null_violation": F.col("country").isNull(),
            "too_long": _longer("customer_id", 20) | _longer("country", 100)},
        "dim_products": {
            "null_key": F.col("stock_code").isNull(),
            "too_long": _longer("stock_code", 20)},
        "fact_transactions": {
            "null_key": F.col("transaction_id").isNull(),
            "not_null_violation": no_value,
            "too_long": _longer("transaction_id", 50) | _longer("invoice_no", 20)
            | _longer("customer_id", 20) | _longer("stock_code", 20)}}


def warehouse_audit(customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows breaking each key, not-null, width and reference rule (13 checks)."""
    def count_if(df, checks):
        return df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in checks])

    def rows(table, wide, names):
        return wide.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check_name"),
                     F.col(n).alias("failing_rows")) for n in names])).alias("r")).select("r.*")

    def single(table, name, df):
        return df.select(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                         F.col("n").alias("failing_rows"))

    faults = row_faults()
    cust = count_if(customers, faults["dim_customers"].items())
    prod = count_if(products, faults["dim_products"].items())
    facts = count_if(fact, faults["fact_transactions"].items())

    def orphan_count(key, dim):
        rows = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        return (rows.join(_dim_keys(dim, key), key, "left_anti")
                .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n")))

    parts = [
        rows("dim_customers", cust, ["null_key"]),
        single("dim_customers", "repeated_key", _repeated_rows(customers, "customer_id")),
        rows("dim_customers", cust, ["not_null_violation", "too_long"]),
        rows("dim_products", prod, ["null_key"]),
        single("dim_products", "repeated_key", _repeated_rows(products, "stock_code")),
        rows("dim_products", prod, ["too_long"]),
        rows("fact_transactions", facts, ["null_key"]),
        single("fact_transactions", "repeated_key", _repeated_rows(fact, "transaction_id")),
        rows("fact_transactions", facts, ["not_null_violation", "too_long"]),
        single("fact_transactions", "orphan_customer", orphan_count("customer_id", customers)),
        single("fact_transactions", "orphan_product", orphan_count("stock_code", products)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_distribution(rejects: DataFrame) -> DataFrame:
    """Rejected lines per exact error text, most frequent first."""
    return (rejects.groupBy("error").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc("error")))


REPORT_READY = "Report Generated"
NO_QUARANTINE = "Bad records file not found. Run ETL first."


def data_quality_report(rejects: DataFrame | None) -> DataFrame:
    """Reject total, reject count per error text, and a status.

    The map holds one entry per distinct error text; texts are combinations of
    a fixed set of codes, so the single output row stays small however many
    lines are rejected.
    """
    if rejects is None:
        spark = _active_session()
        return spark.createDataFrame(
            [(None, None, NO_QUARANTINE)],
            "total_bad_records bigint, error_distribution map<string,bigint>, status string")
    per_error = rejects.groupBy("error").agg(F.count(F.lit(1)).alias("rows"))
    return per_error.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_bad_records"),
        F.coalesce(F.map_from_entries(F.collect_list(F.struct("error", "rows"))),
                   F.create_map().cast("map<string,bigint>")).alias("error_distribution"),
    ).withColumn("status", F.lit(REPORT_READY))


def _active_session():
    from pyspark.sql import SparkSession
    return SparkSession.active()
