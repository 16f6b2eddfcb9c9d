"""Small invoice-line frames built by the tests themselves."""

from __future__ import annotations

FIELDS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
          "CustomerID", "Country")
SCHEMA = "src_order bigint, file_name string, " + ", ".join(f"{f} string" for f in FIELDS)

# Made-up invoice lines covering each rule, with odd values on purpose.
EDGE_LINES = [
    (0, "a.csv", "1001", "a1", "Red Mug", "6", "2010-12-01 08:26:00", "2.55", "501", "France"),
    (1, "a.csv", "C1002", "B2", "Lamp", "-1", "2010-12-02 09:00:00", "4.00", "502", "Spain"),
    (2, "a.csv", " 1003 ", "b2\t", None, "2.0", "2010-12-31 23:59:59", "4.00", "502", "Italy"),
    (3, "a.csv", "1004", "B2", "Lamp", "1", "2011-01-01 00:00:00", "0.001", None, "Norway"),
    (4, "a.csv", "1005", "C3", "RED MUG", "1", "2011-03-05 10:00:00", "1.005", "nan", "Japan"),
    (5, "b.csv", "1006", "A1", "Other name", "10", "2011-03-06 11:00:00", "2.55", "501", "Germany"),
    (6, "b.csv", "1006", "A1", "Other name", "10", "2011-03-06 11:00:00", "2.55", "501", "Germany"),
    (7, "b.csv", "1007", "A1", "Red Mug", "2.5", "2011-03-07 12:00:00", "0", "503", "France"),
    (8, "b.csv", "1008", "A1", "Red Mug", "1", None, "2.55", "503", None),
    (9, "b.csv", "1009", None, "Red Mug", "1", "2011-03-08 13:00:00", "2.55", "503", "France"),
    (10, "b.csv", "1010", "D4", "Réd Mug", "4", "4/1/2011 14:00", "0.125", "  ", "  "),
    (11, "c.csv", "1011", "E5", "Mug", "1,000", "2011-04-02 10:00:00", "$2.50", "NA", "NA"),
    (12, "c.csv", "1012", "E5", "Mug", "3", "2023-02-30 10:00:00", "inf", "30123.0", "UK"),
    (13, "c.csv", "1013", "X" * 21, "Mug", "1", "13/2/2022 7:38", "1e8", "504", "UK"),
    (14, "c.csv", "NULL", "E5", "Mug", "+6", "2011-04-03 10:00:00", "-11.06", "505", "UK"),
    (15, "c.csv", "1015", "E5", "Mug", "99999999999", "2011-04-03 10:00:00", "2", "506", "UK"),
    (16, "c.csv", "1016", "E5", "Mug", "0", "TBD", "abc", "507", "C" * 101),
]

EXPECTED_ERRORS = {
    0: "", 1: "Quantity:not_positive", 2: "", 3: "", 4: "", 5: "", 6: "",
    7: "Quantity:not_integer;UnitPrice:not_positive",
    8: "InvoiceDate:missing;Country:missing",
    9: "StockCode:missing",
    10: "",
    11: "Quantity:not_numeric;UnitPrice:not_numeric;Country:missing",
    12: "InvoiceDate:not_timestamp;UnitPrice:out_of_range",
    13: "StockCode:too_long;InvoiceDate:not_timestamp;UnitPrice:out_of_range",
    14: "InvoiceNo:missing;UnitPrice:not_positive",
    15: "Quantity:out_of_range;UnitPrice:out_of_range",
    16: "Quantity:not_positive;InvoiceDate:not_timestamp;UnitPrice:not_numeric;Country:too_long",
}


def edge_lines(spark):
    return spark.createDataFrame(EDGE_LINES, SCHEMA)
