"""The warehouse tables under their own names in Spark's catalog.

Named tables can be read by any query of the session, or of any other session
on the same metastore: ``spark.table("retail.fact_transactions")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators import reports
from tillroll.sinks.warehouse import SCHEMAS, TABLES, Warehouse, conform

DATABASE = "retail"

# What each table holds, and the rules that validation keeps and the audits check.
COMMENTS = {
    "dim_customers": "One row for each customer; customer_id is the key, and country is required",
    "dim_products": "One row for each stock code, which is the key",
    "fact_transactions": "One row for each invoice line; transaction_id is the key, and only customer_id and stock_code may be null",
}


def create_named_tables(warehouse: Warehouse, database: str = DATABASE) -> None:
    """Create the database and its three tables where they are missing, over the warehouse's folders.

    A table that exists stays as it is, wherever its rows are.
    """
    spark = warehouse.spark
    warehouse.create()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({SCHEMAS[name]}) USING parquet "
                  "OPTIONS (recursiveFileLookup 'true', path '{path}') COMMENT '{comment}'"
                  .format(path=warehouse.path(name).replace("'", "\\'"), comment=COMMENTS[name]))
        spark.catalog.refreshTable(f"`{database}`.`{name}`")


def named_table(warehouse: Warehouse, name: str, database: str = DATABASE) -> DataFrame:
    return warehouse.spark.table(f"`{database}`.`{name}`")


def fill_named_tables(warehouse: Warehouse, tables: dict[str, DataFrame], database: str = DATABASE) -> None:
    """Replace the rows of the named tables, dimensions before the fact; repeats and nulls are kept."""
    for name in TABLES:
        tables[name].select(*conform(SCHEMAS[name])).write.insertInto(f"`{database}`.`{name}`", overwrite=True)


def publish_warehouse(warehouse: Warehouse, tables: dict[str, DataFrame], database: str = DATABASE) -> DataFrame:
    """Create and fill the named tables, and report the headline KPIs from them.

    Without a quarantine in the warehouse, no line counts as rejected. Running
    it again with the same tables changes nothing.
    """
    create_named_tables(warehouse, database)
    fill_named_tables(warehouse, tables, database)
    customers, products, fact = (named_table(warehouse, name, database) for name in TABLES)
    return reports.load_metrics(fact, customers, products, warehouse.read_quarantine())
