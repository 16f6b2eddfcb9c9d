"""Mended warehouses, and invoices that are delivered again, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lines import FIELDS, SCHEMA
from tillroll.operators import baskets, customers, quality
from tillroll.plans import repair
from tillroll.plans.corrections import current_lines, invoice_versions, load_corrections
from tillroll.plans.load import stage_lines
from tillroll.sinks.warehouse import SCHEMAS, TABLES, Warehouse


def day(n):
    return dt.datetime(2022, 1, n)


def damaged(spark, root):
    def sale(key, invoice, customer, code, when, units=1):
        return key, invoice, customer, code, units, Decimal("2.00"), Decimal("2.00"), when

    rows = {
        "dim_customers": [("7", "FR", day(2)), ("7", "DE", day(1)), ("7", None, day(1)), (None, "UK", day(1)), ("8", "UK", day(1)),
                          ("8", "UK", day(1)), ("x" * 21, "UK", day(1))],
        "dim_products": [("A", None, day(1)), ("A", "Mug", day(1)), ("B", "Lamp", day(1))],
        "fact_transactions": [sale("T0", "1", "7", "A", day(3)), sale("T0", "1", "9", "C", day(4)), sale("T1", "1", "10", None, day(3)),
                              sale("T2", None, "11", "D", day(3)), sale("T3", "2", None, "E", day(3)), sale("T3", "2", "8", "B", day(3)),
                              sale("T4", "2", "8", "F", day(3)), sale("T4", "2", "8", "F", day(3)), sale("T4", "2", "8", "F", day(3)),
                              sale(None, "3", "8", "B", day(3))]}
    warehouse = Warehouse(spark, root)
    warehouse.seed({name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in TABLES})
    return warehouse


def contents(warehouse):
    return {name: sorted(map(tuple, warehouse.read(name).collect()), key=repr) for name in TABLES}


def test_a_repair_leaves_no_fault_and_keeps_what_it_removed(spark, scratch_dir):
    warehouse = damaged(spark, scratch_dir)
    before = contents(warehouse)
    found = sorted(map(tuple, repair.repair_warehouse(warehouse, day(9)).collect()), key=repr)
    assert found == sorted([
        ("dim_customers", "7", "broken", 1), ("dim_customers", None, "broken", 1), ("dim_customers", "x" * 21, "broken", 1),
        ("dim_customers", "7", "repeated", 1), ("dim_customers", "8", "repeated", 1), ("dim_customers", "10", "added", 1),
        ("dim_products", "A", "repeated", 1), ("dim_products", "F", "added", 1),
        ("fact_transactions", "T2", "broken", 1), ("fact_transactions", None, "broken", 1), ("fact_transactions", "T0", "repeated", 1),
        ("fact_transactions", "T3", "repeated", 1), ("fact_transactions", "T4", "repeated", 2)], key=repr)
    after = contents(warehouse)
    assert after["dim_customers"] == [("10", "Unspecified", day(9)), ("7", "DE", day(1)), ("8", "UK", day(1))]
    assert after["dim_products"] == [("A", "Mug", day(1)), ("B", "Lamp", day(1)), ("F", None, day(9))]
    assert [(r[0], r[2]) for r in after["fact_transactions"]] == [("T0", "7"), ("T1", "10"), ("T3", "8"), ("T4", "8")]
    audit = quality.warehouse_audit(*[warehouse.read(name) for name in TABLES]).collect()
    assert [r.failing_rows for r in audit] == [0] * 13

    def removed(name):
        return [tuple(r)[2:] for r in spark.read.parquet(repair.removed_path(warehouse, name)).collect()]

    aside = {name: removed(name) for name in TABLES}
    for name in TABLES:
        stays = [r for r in after[name] if r[-1] != day(9)]
        assert sorted(stays + aside[name], key=repr) == before[name]

    assert repair.repair_warehouse(warehouse).collect() == []
    assert contents(warehouse) == after
    assert {name: len(removed(name)) for name in TABLES} == {name: len(aside[name]) for name in TABLES}


def delivery(spark, rows):
    """Each row: file, invoice, quantity."""
    return spark.createDataFrame([(i, file, invoice, "A", "Mug", units, "2022-01-05 10:00:00", "1.50", "7", "FR")
                                  for i, (file, invoice, units) in enumerate(rows)], SCHEMA)


def test_the_last_version_of_an_invoice_counts_alone(spark, scratch_dir):
    raw = delivery(spark, [("z", "1", "2"), ("z", "1", "2"), ("z", "2", "1"), ("z", None, "1"), ("b", "1", "4"), ("b", "1", "x"),
                           ("b", "3", "1"), ("a", "3", "-1"), ("a", " 2 ", "5"), (None, "4", "1")])
    assert set(FIELDS) < set(raw.columns)
    warehouse = Warehouse(spark, scratch_dir)
    found = sorted(map(tuple, load_corrections(spark, raw.repartition(3), warehouse).collect()))
    assert found == [("1", "b", 2, 1, Decimal("6.00"), Decimal("6.00")), ("2", "a", 2, 1, Decimal("7.50"), Decimal("1.50")),
                     ("3", "a", 2, 0, Decimal("0.00"), Decimal("1.50")), ("4", None, 1, 1, Decimal("1.50"), None)]
    facts = sorted((r.transaction_id, r.invoice_no, r.quantity) for r in warehouse.read("fact_transactions").collect())
    assert facts == [("TXN_0", "1", 4), ("TXN_1", "2", 5), ("TXN_2", "4", 1)]
    assert sorted((r.row, r.error) for r in warehouse.read_quarantine().collect()) == [
        (3, "InvoiceNo:missing"), (5, "Quantity:not_numeric"), (7, "Quantity:not_positive")]


def test_invoices_are_not_broadcast(spark, scratch_dir, capsys):
    staged = stage_lines(spark, delivery(spark, [("z", "1", "2"), ("b", "1", "4")]), f"{scratch_dir}/lines", keep=["file_name"])
    versions = invoice_versions(staged)
    for plan in (versions, current_lines(staged, versions.where("current"))):
        plan.explain()
        shown = capsys.readouterr().out
        assert "SortMergeJoin" in shown and "Broadcast" not in shown


def test_a_large_invoice_is_paired_in_pieces(spark, scratch_dir):
    rows = [("1", code) for code in "ABCDEFGHIJKLMN"] + [("2", "A"), ("2", "N"), ("2", "N"), ("3", "Z"), (None, "A"), ("4", None), ("4", "A")]
    fact = spark.createDataFrame(rows, "invoice_no string, stock_code string")
    whole = sorted(map(tuple, baskets.bought_together(fact, f"{scratch_dir}/whole").collect()))
    split = sorted(map(tuple, baskets.bought_together(fact, f"{scratch_dir}/split", piece=3).collect()))
    assert split == whole
    assert whole[:3] == [("A", 1, "N", 2, 2 / 3), ("A", 2, "B", 1, 1 / 3), ("A", 3, "C", 1, 1 / 3)]
    assert len(whole) == 14 * 10


def test_equal_customers_share_a_score(spark, scratch_dir):
    rows = [("7", "1", 9, "5"), ("7", "2", 8, "5"), ("8", "3", 9, "-1"), ("9", None, 1, "10"), ("10", "4", 3, "2"), ("11", "5", 3, "2"),
            (None, "6", 20, "99")]
    fact = spark.createDataFrame([(c, i, day(n), Decimal(amount)) for c, i, n, amount in rows],
                                 "customer_id string, invoice_no string, transaction_date timestamp_ntz, total_amount decimal(10,2)")
    found = sorted(map(tuple, customers.customer_segments(fact, scratch_dir).collect()))
    assert found == [("10", 6, 1, Decimal(2), 2, 2, 2), ("11", 6, 1, Decimal(2), 2, 2, 2), ("7", 0, 2, Decimal(10), 4, 5, 4),
                     ("8", 0, 1, Decimal(-1), 4, 2, 1), ("9", 8, 0, Decimal(10), 1, 1, 4)]
    assert customers.customer_segments(fact.where("false"), f"{scratch_dir}/none").collect() == []


def test_pairs_are_counted_by_more_tasks_when_there_are_more(spark):
    rows = spark.range(40).selectExpr("'1' AS invoice_no", "string(id) AS stock_code")
    plan = baskets._pairs(rows, piece=100, pairs_at_once=10)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 78), REPARTITION_BY_NUM") >= 2  # 40 products make 780 pairs
