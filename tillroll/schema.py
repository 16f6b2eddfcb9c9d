"""The fields of a raw invoice line, shared by readers and rules."""

# The eight fields of a delivered invoice line, in field order.
RAW_FIELDS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
              "CustomerID", "Country")
# Fields a delivery must have as columns; a missing Description reads as null.
REQUIRED_FIELDS = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
