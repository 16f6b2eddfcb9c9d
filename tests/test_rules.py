"""Line rules on made-up lines with odd values, checked value by value."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

from lines import EXPECTED_ERRORS, edge_lines
from pyspark.sql import functions as F
from tillroll.functions import cleaning, money, parsing
from tillroll.operators import ordering, star, validation
from tillroll.plans.load import STAGED_COLUMNS, stage_lines


def by_order(df, *cols):
    return {r.src_order: (tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]]) for r in df.collect()}


def test_error_codes_accumulate_in_field_order(spark):
    got = by_order(validation.validate_rows(edge_lines(spark)), "error")
    assert got == EXPECTED_ERRORS


def test_cleaning(spark):
    clean = by_order(validation.clean_lines(edge_lines(spark)), "invoice_no", "stock_code", "description",
                     "customer_id", "country")
    assert clean[0] == ("1001", "A1", "Red Mug", "501", "France")
    assert clean[2] == ("1003", "B2", None, "502", "Italy")          # tab stripped, key upper-cased
    assert clean[3][3] == "GUEST_USER" and clean[4][3] == "GUEST_USER"
    assert clean[10][3:] == ("GUEST_USER", "")                     # blank country is present
    assert clean[11][3:] == ("GUEST_USER", None)                   # NA is a null token
    assert clean[12][3] == "30123.0"                               # written form kept
    assert clean[14][0] is None                                    # NULL token


def test_missing_to_null_keeps_other_values(spark):
    df = spark.createDataFrame(
        [(0, " NA ", "na", "Nan", "  ", "NULL", "#N/A N/A", "-1.#IND", "x")],
        "src_order bigint, InvoiceNo string, StockCode string, Description string, Quantity string, "
        "InvoiceDate string, UnitPrice string, CustomerID string, Country string")
    row = validation.missing_to_null(df).collect()[0]
    assert (row.InvoiceNo, row.StockCode, row.Description, row.Quantity) == (" NA ", "na", "Nan", "  ")
    assert (row.InvoiceDate, row.UnitPrice, row.CustomerID, row.Country) == (None, None, None, "x")


def test_quantity_and_price_readings(spark):
    q = by_order(validation.check_quantity(edge_lines(spark)), "quantity", "reason")
    assert q[0] == (6, "ok") and q[2] == (2, "ok") and q[14] == (6, "ok")
    assert q[7] == (None, "not_integer") and q[11] == (None, "not_numeric")
    assert q[15] == (None, "out_of_range") and q[16] == (None, "not_positive")
    p = by_order(validation.check_unit_price(edge_lines(spark)), "price", "reason")
    assert p[3] == (0.001, "ok") and p[11] == (None, "not_numeric")
    assert p[12] == (float("inf"), "out_of_range") and p[13] == (1e8, "out_of_range")
    assert p[14] == (-11.06, "not_positive")


def test_dates(spark):
    d = by_order(validation.parse_invoice_date(edge_lines(spark)), "invoice_ts", "date_status")
    assert d[10] == (dt.datetime(2011, 4, 1, 14, 0), "ok")
    assert d[8] == (None, "missing")
    assert d[12] == (None, "not_timestamp") and d[13] == (None, "not_timestamp")


def test_storage_limits_listed_in_field_order(spark):
    v = by_order(validation.check_storage_limits(edge_lines(spark)), "violations")
    assert v[13] == ["StockCode:too_long", "UnitPrice:out_of_range"]
    assert v[16] == ["Country:too_long"]
    assert 0 not in v


def test_money_rounds_price_and_total_separately(spark):
    valid = validation.valid_lines(validation.validate_lines(edge_lines(spark)))
    money = by_order(star.money_columns(valid), "unit_price", "total_amount")
    assert money[3] == (Decimal("0.00"), Decimal("0.00"))
    assert money[4] == (Decimal("1.01"), Decimal("1.01"))
    assert money[10] == (Decimal("0.13"), Decimal("0.50"))      # total from 0.125, not 0.13


def test_transaction_ids_have_no_gaps_and_follow_input_order(spark):
    valid = validation.valid_lines(validation.validate_lines(edge_lines(spark)))
    ids = by_order(ordering.transaction_ids(valid, partitions=3), "transaction_id")
    assert ids == {0: "TXN_0", 2: "TXN_1", 3: "TXN_2", 4: "TXN_3", 5: "TXN_4", 6: "TXN_5", 10: "TXN_6"}


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 + (id % 3) AS src_order")
    expected = {r.src_order: i for i, r in enumerate(sorted(df.collect(), key=lambda r: r.src_order))}
    for parts, ranges in ((1, 1), (7, 5), (13, 40)):
        got = by_order(ordering.add_positions(df.repartition(parts), "src_order", partitions=ranges), "row_index")
        assert got == expected


def test_dimensions_keep_first_valid_line(spark):
    valid = validation.valid_lines(validation.validate_lines(edge_lines(spark)))
    customers = {r.customer_id: r.country for r in star.dim_customers(valid).collect()}
    assert customers == {"501": "France", "502": "Italy", "GUEST_USER": "Norway"}
    products = {r.stock_code: r.description for r in star.dim_products(valid).collect()}
    assert products["B2"] is None                                 # null first description wins
    assert products["A1"] == "Red Mug"


def test_first_attributes_are_found_without_joining_all_lines(spark):
    lines = spark.createDataFrame([(3, "a", "x"), (1, "a", None), (2, "b", "y"), (None, "c", "z"), (0, None, "w"), (4, "b", "v")],
                                  "src_order long, stock_code string, description string")
    found = star.first_attribute(lines, "stock_code", "description")
    assert {tuple(r) for r in found.collect()} == {("a", None), ("b", "y"), (None, "w")} and found.count() == 3
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_custom_rule_adds_a_code_after_builtin_ones(spark):
    from pyspark.sql import functions as F
    rules = [validation.FieldRule("Country", reason="unknown", check=lambda c: c != F.lit("UK"))]
    got = by_order(validation.validate_rows(edge_lines(spark), rules), "error")
    assert got[14] == "InvoiceNo:missing;UnitPrice:not_positive;Country:unknown"
    assert got[16].endswith("Country:too_long")                  # built-in failure wins
    assert got[0] == ""


def test_rules_run_without_python(spark):
    plan = validation.validate_rows(edge_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_positions_follow_several_columns(spark):
    df = spark.createDataFrame([(g, i) for g in "ba" for i in (3, 1, 2)], "part string, place int").repartition(3)
    got = {(r.part, r.place): r.row_index for r in ordering.add_positions(df, ("part", "place"), partitions=4).collect()}
    assert got == {("a", 1): 0, ("a", 2): 1, ("a", 3): 2, ("b", 1): 3, ("b", 2): 4, ("b", 3): 5}
    assert ordering.add_positions(df.where("false"), "place").count() == 0


def test_numbered_facts_are_read_without_a_shuffle_or_sort_of_lines(spark, scratch_dir):
    import os

    from tillroll.plans import load

    staged = load.stage_lines(spark, edge_lines(spark), os.path.join(scratch_dir, "staged"))
    valid = validation.valid_lines(staged)
    plan = star.fact_transactions(valid)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(src_order" not in plan and "rangepartitioning" not in plan and "row_number" not in plan
    # Lines are aggregated by hash; only the one line of each key that is left is sorted.
    first_step = star.first_attribute(valid, "stock_code", "description")._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(src_order" in next(x for x in first_step.splitlines() if "partial_min" in x and "HashAggregate" in x)


def test_line_rules_are_small_enough_to_be_compiled(spark, scratch_dir, capsys):
    edge_lines(spark).write.parquet(f"{scratch_dir}/lines")
    lines = spark.read.parquet(f"{scratch_dir}/lines")
    validation.validate_lines(lines).select(*STAGED_COLUMNS).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets larger methods


def test_only_lines_with_other_characters_are_searched_for_all_white_space(spark):
    texts = spark.createDataFrame([(0, " a\t", "b"), (1, "\u3000a\u00a0", "b"), (2, None, "b"), (3, "a ", "\u00e9")],
                                  "n int, x string, y string")
    white_space = cleaning.white_space_in(F.col("x"), F.col("y"))
    rows = texts.select("n", white_space.alias("w"), cleaning.strip(F.col("x"), white_space).alias("x")).orderBy("n").collect()
    assert [r.x for r in rows] == ["a", "a", None, "a"]
    assert [r.w == cleaning.ASCII_WHITE_SPACE for r in rows] == [True, False, True, False]


def test_money_limit_is_that_of_the_stored_column(spark):
    end = 99_999_999.995
    values = [end, math.nextafter(end, 0), math.nextafter(end, math.inf), -end, math.nextafter(-end, 0), 0.0, math.inf, -math.inf,
              1e300, math.nan, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    fits = F.col("x").isNull() | F.isnan("x") | money.to_cents(F.col("x")).isNotNull()
    assert df.where(parsing.exceeds_money(F.col("x")) == fits).count() == 0


def test_numbering_stores_no_texts_that_only_dimensions_hold(spark, scratch_dir):
    staged = stage_lines(spark, edge_lines(spark), f"{scratch_dir}/lines")
    star.fact_transactions(validation.valid_lines(staged), work=f"{scratch_dir}/numbering")
    assert not {"description", "country"} & set(spark.read.parquet(f"{scratch_dir}/numbering/_txn").columns)
