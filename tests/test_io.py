"""Round trips through every reader and writer, on files the tests write."""

from __future__ import annotations

import csv
import io
import json
import os
import zipfile
from random import Random

from pyspark.sql import functions as F

from tillroll.sinks import clustered, json_export
from tillroll.sources import  quarantine


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


# Made-up CSV: reordered columns, a byte-order mark, CRLF ends, quoted commas,
# doubled quotes and a quoted newline, a null token and an empty cell.
CSV_TEXT = ("\ufeffUnitPrice,Quantity,CustomerID,Country,InvoiceNo,Description,StockCode,InvoiceDate\r\n"
            '2.55,6,501,France,1001,"Mug, ""red""\r\nlarge",a1,2010-12-01 08:26:00\r\n'
            "NA,,502, Spain ,1002,Lamp,B2,12/1/2010 8:26\r\n"
            "\r\n")


def _workbook(rows, date_cells=()):
    """A minimal made-up XLSX: shared strings, numbers and a date style."""
    strings, sheet_rows = [], []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if value is None:
                continue
            if isinstance(value, str):
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                style = ' s="1"' if (r, c) in date_cells else ""
                cells.append(f'<c r="{ref}"{style}><v>{value}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    pkg = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="Lines" sheetId="1" '
                                          f'r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {pkg}><Relationship Id="rId1" '
                      'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
                      '</Relationships>')
        book.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/>'
                                       '<xf numFmtId="22"/></cellXfs></styleSheet>')
        book.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings)
                      + "</sst>")
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}'
                                                  "</sheetData></worksheet>")
        book.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s">'
                                                  "<v>0</v></c></row></sheetData></worksheet>")
    return buffer.getvalue()


HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
          "Country"]


def test_quarantine_round_trip_and_missing_file(spark, scratch_dir):
    rows = [(3, "Quantity:not_positive", '{"Description": "Mug, \\"red\\"\\nlarge", "Country": "Ísland"}'),
            (3, "Quantity:not_positive", "{}")]
    df = spark.createDataFrame(rows, "row bigint, error string, data string")
    path = os.path.join(scratch_dir, "quarantine")
    quarantine.write_quarantine(df, path)
    back = quarantine.read_quarantine(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    empty_path = os.path.join(scratch_dir, "empty")
    quarantine.write_quarantine(df.limit(0), empty_path)
    assert quarantine.read_quarantine(spark, empty_path).count() == 0
    header = [open(os.path.join(empty_path, f)).read() for f in os.listdir(empty_path) if f.endswith(".csv")]
    assert "row,error,data\n" in header
    assert quarantine.read_quarantine(spark, os.path.join(scratch_dir, "never_written")) is None


def test_json_export_keeps_nulls_and_drops_non_finite(spark, scratch_dir):
    df = spark.createDataFrame([("a", float("nan"), None), ("b", float("inf"), 1.5)],
                               "k string, x double, y double")
    path = os.path.join(scratch_dir, "json")
    json_export.export_json({"r": df}, path)
    records = [json.loads(r.record) for r in json_export.read_exported(spark, path).collect()]
    assert sorted(records, key=lambda r: r["k"]) == [{"k": "a", "x": None, "y": None},
                                                      {"k": "b", "x": None, "y": 1.5}]


def test_clustered_fact_partitions_by_month_and_sorts_by_customer(spark, scratch_dir):
    fact = spark.createDataFrame(
        [(f"TXN_{i}", "1", c, "A", 1, 1, 1, f"2021-0{m}-0{d} 10:00:00")
         for i, (c, m, d) in enumerate([("B", 1, 2), (None, 1, 3), ("A", 1, 4), ("A", 2, 1), ("A", 1, 1)])],
        "transaction_id string, invoice_no string, customer_id string, stock_code string, quantity int, "
        "unit_price int, total_amount int, transaction_date string",
    ).select("transaction_id", "invoice_no", "customer_id", "stock_code", "quantity",
             F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
             F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
             F.col("transaction_date").cast("timestamp_ntz").alias("transaction_date"))
    path = os.path.join(scratch_dir, "clustered")
    clustered.write_clustered_fact(fact, path, partitions=1)
    assert sorted(d for d in os.listdir(path) if d.startswith("month=")) == ["month=2021-01", "month=2021-02"]
    january = clustered.read_clustered_fact(spark, path).where(F.col("month") == "2021-01")
    assert [r.transaction_id for r in january.collect()] == ["TXN_1", "TXN_4", "TXN_2", "TXN_0"]
    assert clustered.read_clustered_fact(spark, path).count() == 5
