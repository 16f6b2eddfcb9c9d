"""All-or-nothing files and tables by name, on lines made up for the test."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from lines import SCHEMA
from tillroll.operators import quality
from tillroll.plans import recovery
from tillroll.plans.recovery import recover_rejects
from tillroll.plans.strict_load import strict_load
from tillroll.sinks import catalog
from tillroll.sinks.warehouse import TABLES, Warehouse

GOOD = ("A1", "Mug", "2", "2021-01-04 10:00:00", "1.50", "501", "France")


def lines(spark, files):
    rows, order = [], 0
    for name, changes in files:
        for change in changes:
            field = dict(zip(("StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"), GOOD)) | change
            rows.append((order, name, f"{name}-{order}", *field.values()))
            order += 1
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_a_stopped_file_leaves_no_trace(spark, scratch_dir):
    wrong, late, large = {"Quantity": "0"}, {"InvoiceDate": "soon"}, {"UnitPrice": "123456789"}
    files = [("good", [{}, wrong, {"InvoiceDate": None}]), ("date", [{"CustomerID": "77"}, late, large]),
             ("fit", [{"CustomerID": "78"}, large, wrong]), ("none", [wrong, wrong]),
             ("both", [{"CustomerID": "79"}, {**large, **wrong}]), (None, [{"StockCode": "b2"}]),
             ("long", [{"StockCode": "x" * 21, "Country": "y" * 101}])]
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    report = {r.file_name: tuple(r)[1:] for r in strict_load(spark, lines(spark, files), warehouse).collect()}
    assert report == {
        "good": ("loaded", None, 3, 1, 2), "date": ("stopped", "bad_date", 3, 0, 0), "fit": ("stopped", "does_not_fit", 3, 0, 0),
        "none": ("stopped", "no_valid_line", 2, 0, 0), "both": ("loaded", None, 2, 1, 1), None: ("loaded", None, 1, 1, 0),
        "long": ("stopped", "does_not_fit", 1, 0, 0)}
    facts = {r.transaction_id: r.invoice_no for r in warehouse.read("fact_transactions").collect()}
    assert facts == {"TXN_0": "good-0", "TXN_1": "both-11", "TXN_2": "None-13"}
    assert {r.customer_id for r in warehouse.read("dim_customers").collect()} == {"501", "79"}
    assert {r.stock_code for r in warehouse.read("dim_products").collect()} == {"A1", "B2"}
    assert {r.row for r in warehouse.read_quarantine().collect()} == {1, 2, 12}


def test_only_stopped_files_leave_the_tables_as_they_were(spark, scratch_dir):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    strict_load(spark, lines(spark, [("a", [{}])]), warehouse)
    strict_load(spark, lines(spark, [("b", [{"InvoiceDate": "soon"}])]), warehouse)
    assert [warehouse.count(name) for name in TABLES] == [1, 1, 1]
    assert warehouse.read_quarantine().count() == 0
    assert strict_load(spark, lines(spark, [("a", [{}])]).where("false"), warehouse).count() == 0


def test_tables_are_created_filled_and_read_by_name(spark, scratch_dir):
    database = f"shop_{uuid.uuid4().hex[:8]}"
    tables = {
        "dim_customers": spark.createDataFrame([("7", "UK", None), ("7", "FR", None), (None, None, None)],
                                               "customer_id string, country string, created_at timestamp"),
        "dim_products": spark.createDataFrame([("A", "x", None)], "stock_code string, description string, created_at timestamp"),
        "fact_transactions": spark.createDataFrame(
            [(f"TXN_{i}", "1", "7", "A", 2, Decimal("1.00"), Decimal(total), None) for i, total in enumerate(["1.00", "1.01", "1.00", "1.01"])],
            "transaction_id string, invoice_no string, customer_id string, stock_code string, quantity int, unit_price decimal(10,2), "
            "total_amount decimal(10,2), transaction_date timestamp_ntz")}
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    for _ in range(2):                                       # a second run changes nothing
        figures = catalog.publish_warehouse(warehouse, tables, database).collect()
        assert [tuple(r) for r in figures] == [(4, 4, 0, 100.0, 4.02, 3, 1, 1.01, 8)]
        for name in TABLES:
            assert sorted(map(str, spark.table(f"{database}.{name}").collect())) == sorted(map(str, tables[name].collect()))
    assert "TXN_3" in [r[0] for r in spark.sql(f"SELECT transaction_id FROM {database}.fact_transactions").collect()]
    none = {name: table.where("false") for name, table in tables.items()}
    assert [tuple(r) for r in catalog.publish_warehouse(warehouse, none, database).collect()] == [(0, 0, 0, 0.0, 0.0, 0, 0, 0.0, 0)]
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_quality_report_with_and_without_a_quarantine(spark):
    rejects = spark.createDataFrame([(1, "a:x", "{}"), (2, "b:y", "{}"), (3, "a:x", "{}")], "row long, error string, data string")
    found = quality.data_quality_report(rejects).first()
    assert (found.total_bad_records, found.error_distribution) == (3, {"a:x": 2, "b:y": 1})
    none = quality.data_quality_report(rejects.where("false")).first()
    assert (none.total_bad_records, none.error_distribution, none.status) == (0, {}, found.status)
    missing = quality.data_quality_report(None).first()
    assert (missing.total_bad_records, missing.error_distribution) == (None, None) and "not found" in missing.status


def test_lines_are_mended_from_their_invoice(spark, scratch_dir):
    day, other = "2021-01-04 10:00:00", "2021-01-05 10:00:00"
    rows = [("1", day, "France", "1"), ("1", None, "France", "1"), ("1", "soon", None, "1"), ("1", day, "FRANCE", "1"),
            ("2", day, "Spain", "1"), ("2", other, "Spain", "1"), ("2", "soon", "Spain", "1"), ("2", other, None, "1"), ("2", None, None, "1"),
            ("3", day, None, "1"), ("1", None, "France", "0"), ("4", day, " ", "1"), ("4", day, None, "1"), ("4", None, "Italy", "1")]
    raw = spark.createDataFrame([(i, "f", no, f"s{i}", "x", quantity, date, "1.50", f"c{i}", country)
                                 for i, (no, date, country, quantity) in enumerate(rows)], SCHEMA).repartition(3)
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    found = {r.src_order: (r.error, f"{r.transaction_date:%d}", r.country) for r in recover_rejects(spark, raw, warehouse).collect()}
    assert found == {1: ("InvoiceDate:missing", "04", "France"), 2: ("InvoiceDate:not_timestamp;Country:missing", "04", "France"),
                     7: ("Country:missing", "05", "Spain"), 13: ("InvoiceDate:missing", "04", "Italy")}
    facts = {r.customer_id for r in warehouse.read("fact_transactions").collect()}
    assert facts == {f"C{i}" for i in (0, 1, 2, 3, 4, 5, 7, 11, 13)} == {r.customer_id for r in warehouse.read("dim_customers").collect()}
    assert {r.row for r in warehouse.read_quarantine().collect()} == {6, 8, 9, 10, 12}


def test_mending_does_not_store_the_valid_lines_again(spark, scratch_dir, monkeypatch):
    sizes, store = [], recovery.stored

    def counted(df, path):
        found = store(df, path)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(recovery, "stored", counted)
    raw = spark.createDataFrame([(i, "f", "1", "s", "x", "1", None if i == 7 else "2021-01-04 10:00:00", "0" if i == 8 else "1.50", "c", "France")
                                 for i in range(20)], SCHEMA)
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    assert [r.src_order for r in recover_rejects(spark, raw, warehouse).collect()] == [7]
    assert (warehouse.count("fact_transactions"), warehouse.read_quarantine().count(), max(sizes)) == (19, 1, 1)
