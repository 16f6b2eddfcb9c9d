"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ("invoice_lines", "landing_files", "warehouse_customers", "warehouse_products",
          "warehouse_transactions", "rejected_lines", "marketplace_lines")


def _glob(path: str) -> str:
    return f"{path}/*.parquet" if os.path.isdir(path) else path


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{_glob(path)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, json_text=False):
    if value is None:
        return None
    if json_text and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9) if value.as_tuple().exponent < -6 else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows, json_columns=()):
    out = []
    for row in rows:
        values = tuple(row)
        out.append(tuple(_norm(v, i in json_columns) for i, v in enumerate(values)))
    return sorted(out, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str, json_columns=()):
    names, expected = duckdb_rows(tables_dir, sql)
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names]
    got = normalized(spark_df.collect(), json_columns)
    want = normalized(expected, json_columns)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
