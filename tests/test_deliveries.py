"""Late deliveries and returns, on lines made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import customers, deliveries

SCHEMA = ("src_order long, received_at timestamp_ntz, InvoiceNo string, StockCode string, Description string, "
          "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string")


def lines(spark, rows):
    return spark.createDataFrame([(i, dt.datetime.fromisoformat(arrived), "1", "A", "x", quantity, date, price, "7", "FR")
                                  for i, (arrived, quantity, date, price) in enumerate(rows)], SCHEMA)


def test_late_lines_count_calendar_months(spark):
    raw = lines(spark, [("2022-02-20", "1", "2022-01-01 00:00:00", "1"), ("2022-03-01", "1", "1/31/2022 9:00", "1"),
                        ("2022-03-01", "x", "2021-12-31 00:00:00", "1"), ("2022-03-02", "1", None, "1"),
                        ("2022-03-02", "1", "2023-01-01 00:00:00", "1")])
    found = sorted(tuple(r) for r in deliveries.late_lines_report(raw).collect())
    assert found == [("2022-02", 1, 0, None), ("2022-03", 4, 2, "2021-12")]


def test_returns_count_in_their_own_month(spark):
    raw = lines(spark, [("2022-02-20", "2", "2022-01-05 00:00:00", "1.005"), ("2022-02-20", "-3", "2022-01-06 00:00:00", "2.5"),
                        ("2022-02-20", "-1", "2022-02-06 00:00:00", "4"), ("2022-02-20", "0", "2022-03-06 00:00:00", "4"),
                        ("2022-02-20", "-1", "2022-03-06 00:00:00", "-4")])
    found = sorted(tuple(r) for r in deliveries.net_revenue(raw).collect())
    assert found == [("2022-01", Decimal("2.01"), Decimal("7.50"), Decimal("-5.49")),
                     ("2022-02", Decimal("0.00"), Decimal("4.00"), Decimal("-4.00"))]


def test_resent_files_match_by_content_in_any_order(spark):
    line = ("1", "A", "x", "1", "2022-01-01", "1", "7", "FR")
    other = ("1", "A", "x", "1", "2022-01-01", "1", None, "FR")
    files = {"b": [other, line], "a": [line, other], "c": [line, other, other], "d": [line, ("1", "A", "x", "1", "2022-01-01", "1", "", "FR")],
             "e": [other, line], "f": [line], "g": [line]}
    rows = [(i * 10 + j, name, *fields) for i, (name, some) in enumerate(files.items()) for j, fields in enumerate(some)]
    raw = spark.createDataFrame(rows, "src_order long, file_name string, InvoiceNo string, StockCode string, Description string, "
                                      "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string")
    found = sorted(map(tuple, deliveries.resent_files(raw.repartition(3)).collect()))
    assert found == [("a", "b", 2), ("e", "b", 2), ("g", "f", 1)]


def test_a_customer_moves_and_comes_back(spark):
    rows = [(0, "7", "FR", "2022-01-05"), (1, "7", "fr", "2022-02-01"), (2, "7", "UK", "2022-01-20"), (3, "7", "", "2022-01-21"),
            (4, "7", "Fr", "2022-03-01"), (5, "8", "DE", "2022-01-01"), (6, "7", "UK", "2022-03-01")]
    valid = spark.createDataFrame([(i, c, place, dt.datetime.fromisoformat(day)) for i, c, place, day in rows],
                                  "src_order long, customer_id string, country string, invoice_date timestamp_ntz")
    found = sorted((r.customer_id, r.period, r.country, f"{r.valid_from:%m-%d}", r.valid_to and f"{r.valid_to:%m-%d}")
                   for r in customers.customer_history(valid.repartition(3)).collect())
    assert found == [("7", 1, "FR", "01-05", "01-20"), ("7", 2, "UK", "01-20", "02-01"), ("7", 3, "fr", "02-01", "03-01"),
                     ("7", 4, "UK", "03-01", None), ("8", 1, "DE", "01-01", None)]


def test_cohorts_count_customers_and_add_up_revenue(spark):
    rows = [("7", "2022-01-05", "10"), ("7", "2022-01-06", "-1"), ("8", "2022-01-07", "5"), ("7", "2022-03-01", "2"),
            ("9", "2022-03-01", "4"), (None, "2022-01-01", "99")]
    fact = spark.createDataFrame([(c, dt.datetime.fromisoformat(day), Decimal(amount)) for c, day, amount in rows],
                                 "customer_id string, transaction_date timestamp_ntz, total_amount decimal(10,2)")
    found = sorted(map(tuple, customers.cohort_value(fact).collect()))
    assert found == [("2022-01", 0, 2, Decimal(14), Decimal(14)), ("2022-01", 2, 1, Decimal(2), Decimal(16)),
                     ("2022-03", 0, 1, Decimal(4), Decimal(4))]
