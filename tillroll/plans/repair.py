"""Mending a stored warehouse whose tables break the rules of their schema."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.plans.load import load_time
from tillroll.session import stored, work_area
from tillroll.sinks.warehouse import TABLES, Warehouse

# The key of each table, and the time that tells which of its rows came first.
KEYS = {"dim_customers": ("customer_id", "created_at"), "dim_products": ("stock_code", "created_at"),
        "fact_transactions": ("transaction_id", "transaction_date")}
UNKNOWN_COUNTRY = "Unspecified"
_ROW = "_row"


def removed_path(warehouse: Warehouse, name: str) -> str:
    """The folder of the rows that repairs took out of table ``name``."""
    return warehouse.path(f"removed_{name}")


def _repeated(whole: DataFrame, key: str, time: str) -> DataFrame:
    """All rows of each key but its earliest; only keys that repeat are compared."""
    repeats = whole.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1").select(key)
    rivals = whole.join(repeats, key, "left_semi")
    others = [c for c in whole.columns if c not in (key, time, _ROW, "change")]
    order = F.struct(*[part.alias(f"{c}_{i}") for c in (time, *others) for i, part in enumerate((F.col(c).isNull(), F.col(c)))], _ROW)
    first = rivals.groupBy(key).agg(F.min(order).alias("first")).select(F.col(f"first.{_ROW}").alias(_ROW))
    return rivals.join(first, _ROW, "left_anti").withColumn("change", F.lit("repeated"))


def _split(warehouse: Warehouse, name: str, work: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a table that stay, and those to remove with the reason in ``change``."""
    key, time = KEYS[name]
    broken = F.coalesce(reduce(or_, [F.coalesce(fault, F.lit(False)) for fault in quality.row_faults()[name].values()]), F.lit(False))
    # The rows are numbered as they are stored, which tells identical rows apart.
    rows = stored(warehouse.read(name).withColumns({"change": F.when(broken, "broken"), _ROW: F.monotonically_increasing_id()}),
                  f"{work}/{name}")
    whole = rows.where("change IS NULL")
    removed = stored(rows.where("change IS NOT NULL").unionByName(_repeated(whole, key, time)), f"{work}/removed_{name}")
    return whole.join(removed.select(_ROW), _ROW, "left_anti").drop(_ROW, "change"), removed.drop(_ROW)


def _unknown_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    return fact.select(key).where(F.col(key).isNotNull()).distinct().join(dimension.select(key), key, "left_anti")


def repair_warehouse(warehouse: Warehouse, run_ts: dt.datetime | None = None) -> DataFrame:
    """Mend the three tables in place, and set aside every row that is removed.

    Rows that break a rule by themselves go first ('broken'). Then each key
    keeps its earliest row, and the others go ('repeated'); ties are settled by
    the other columns in their order, nulls last. Last, customers and products
    that only the transactions know are 'added' to their dimension.

    Returns the number of rows for each ``table_name``, ``key`` and ``change``.
    The removed rows are appended, unchanged, to the folders of
    ``removed_path``, before any table is replaced. So a repair that was
    stopped can be run again; it may then set the same rows aside twice.
    """
    time = F.lit((run_ts or load_time()).isoformat(sep=" ")).cast("timestamp")
    with work_area(warehouse.spark, "repair") as work:
        split = {name: _split(warehouse, name, work) for name in TABLES}
        kept = {name: stays for name, (stays, _) in split.items()}
        removed = {name: rows for name, (_, rows) in split.items()}
        fact = kept["fact_transactions"]
        added = {
            "dim_customers": stored(_unknown_keys(fact, kept["dim_customers"], "customer_id")
                                    .select("customer_id", F.lit(UNKNOWN_COUNTRY).alias("country"), time.alias("created_at")),
                                    f"{work}/added_customers"),
            "dim_products": stored(_unknown_keys(fact, kept["dim_products"], "stock_code")
                                   .select("stock_code", F.lit(None).cast("string").alias("description"), time.alias("created_at")),
                                   f"{work}/added_products")}
        changes = [rows.select(F.lit(name).alias("table_name"), F.col(KEYS[name][0]).alias("key"), "change")
                   for name, rows in removed.items()]
        changes += [rows.select(F.lit(name).alias("table_name"), F.col(KEYS[name][0]).alias("key"), F.lit("added").alias("change"))
                    for name, rows in added.items()]
        report = stored(reduce(DataFrame.unionByName, changes).groupBy("table_name", "key", "change").agg(F.count("*").alias("rows")),
                        warehouse.path("repair_report"))
        for name, rows in removed.items():
            rows.select(F.lit(name).alias("table_name"), "change", *[c for c in rows.columns if c != "change"]).write.mode(
                "append").parquet(removed_path(warehouse, name))
        for name in TABLES:
            warehouse.write(name, kept[name].unionByName(added[name]) if name in added else kept[name], "overwrite")
        return report
