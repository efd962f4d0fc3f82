"""Table layouts: raw invoice lines, prepared lines, the feed and the requests.

Column names are snake_case; the header names used by spreadsheets, CSV
exports and the relational ``transactions`` table are listed alongside so
that readers and writers can translate in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
]

DERIVED_COLUMNS = ["revenue", "invoice_date", "invoice_year"]

PREPARED_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

# Raw lines as the workbook sheets hold them (customer number stored as a double).
RAW_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

# Raw lines once typed: the customer number is a whole number.
RAW_LINE_SCHEMA = T.StructType(
    [f if f.name != "customer_id" else T.StructField("customer_id", T.LongType()) for f in RAW_SHEET_SCHEMA.fields]
)

PREPARED_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields
    + [
        T.StructField("revenue", T.DoubleType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("invoice_year", T.IntegerType()),
    ]
)

# Header names of the spreadsheet and CSV exports, in column order.
SHEET_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

# Column names of the relational table "transactions" used by the SQL analyses.
DB_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "CustomerID",
    "country": "Country",
    "revenue": "Revenue",
    "invoice_date": "InvoiceDateOnly",
    "invoice_year": "InvoiceYear",
}

# Every header spelling a reader accepts, mapped to our column name.
HEADER_ALIASES = {
    **{v: k for k, v in SHEET_HEADERS.items()},
    **{v: k for k, v in DB_HEADERS.items()},
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    **{c: c for c in PREPARED_COLUMNS},
}

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_time", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

COORDS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
    ]
)
