"""The warehouse: three Parquet tables and a quarantine CSV under one folder.

Layout under ``root``::

    dim_customers/       customer_id, country, created_at
    dim_products/        stock_code, description, created_at
    fact_transactions/   transaction_id ... transaction_date
    quarantine/          CSV with header row,error,data

Parquet tables cannot enforce keys, NOT NULL or widths; the validation rules
keep those promises before a write, and the audits in
``tillroll.operators.quality`` check stored tables afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import quarantine as Q

TABLES = ("dim_customers", "dim_products", "fact_transactions")

CUSTOMER_SCHEMA = "customer_id string, country string, created_at timestamp"
PRODUCT_SCHEMA = "stock_code string, description string, created_at timestamp"
FACT_SCHEMA = ("transaction_id string, invoice_no string, customer_id string, stock_code string, "
               "quantity int, unit_price decimal(10,2), total_amount decimal(10,2), "
               "transaction_date timestamp_ntz")
SCHEMAS = {"dim_customers": CUSTOMER_SCHEMA, "dim_products": PRODUCT_SCHEMA,
           "fact_transactions": FACT_SCHEMA}


def conform(schema: str) -> list[Column]:
    """Columns of ``schema`` in order, each cast to its declared type."""
    fields = [f.split(" ", 1) for f in schema.split(", ")]
    return [F.col(name).cast(kind).alias(name) for name, kind in fields]


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse; every method is a plain Spark read or write."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def quarantine_path(self) -> str:
        return self.path("quarantine")

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """A stored table; a table never written reads as empty."""
        reader = self.spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
        try:
            return reader.parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], SCHEMAS[name])

    def create(self) -> None:
        """Create empty tables that do not exist yet (``CREATE TABLE IF NOT EXISTS``)."""
        for name in TABLES:
            if not self.exists(name):
                self.spark.createDataFrame([], SCHEMAS[name]).write.mode("overwrite").parquet(self.path(name))

    def write(self, name: str, df: DataFrame, mode: str) -> None:
        """Overwrite (full refresh) or append a table, with the warehouse column order."""
        df.select(*conform(SCHEMAS[name])).write.mode(mode).parquet(self.path(name))

    def write_load(self, name: str, df: DataFrame, load: int) -> None:
        """Write one numbered load into a table; writing it again replaces its rows instead of adding to them."""
        df.select(*conform(SCHEMAS[name])).write.mode("overwrite").parquet(f"{self.path(name)}/load-{load}")

    def count(self, name: str) -> int:
        return self.read(name).count()

    def write_quarantine(self, rejects: DataFrame) -> None:
        Q.write_quarantine(rejects, self.quarantine_path)

    def read_quarantine(self) -> DataFrame | None:
        """The quarantine rows, or None when no quarantine was ever written."""
        return Q.read_quarantine(self.spark, self.quarantine_path)

    def seed(self, tables: dict[str, DataFrame]) -> None:
        """Copy existing tables (for example an earlier load) into this warehouse."""
        for name in TABLES:
            self.write(name, tables[name], "overwrite")
