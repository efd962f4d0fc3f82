"""Building and persisting the prepared fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.prepare import add_derived_columns, prepare, type_raw_lines, with_listed_countries, without_shared_copies
from tillroll.plans.line_store import read_prepared
from tillroll.session import lasting_dir
from tillroll.sources.files import write_prepared
from tillroll.sources.tables import read_coords, read_sheets


def prepared_output_path(spark: SparkSession, source_dir: str, variant: str) -> str:
    """Stable output folder of the prepared table built from ``source_dir``: a rerun replaces it."""
    return lasting_dir(spark, f"prepared-{variant}", source_dir)


def build_prepared(
    spark: SparkSession, source_dir: str, out_path: str, drop_missing_customers: bool = False
) -> DataFrame:
    """Stack both sheets, derive revenue/date/year, sort by invoice time and write
    Parquet partitioned by invoice year to ``out_path`` (replacing it); return the table as written."""
    tx = prepare(*read_sheets(spark, source_dir), drop_missing_customers=drop_missing_customers)
    # Year first: the year-partitioned writer needs rows ordered by year, and (year, time)
    # is the same order as time alone, so no second sort breaks the time order in files.
    ordered = tx.orderBy(F.asc_nulls_last("invoice_year"), F.asc_nulls_last("invoice_ts"))
    write_prepared(ordered, out_path, "parquet")
    return read_prepared(spark, out_path)


def prepare_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared fact table with every line kept."""
    return build_prepared(spark, source_dir, prepared_output_path(spark, source_dir, "all"))


def prepare_known_customer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared fact table restricted to lines with a customer number."""
    return build_prepared(
        spark, source_dir, prepared_output_path(spark, source_dir, "known"), drop_missing_customers=True
    )


PREPARED_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_ts, price, CAST(customer_id AS BIGINT) AS customer_id,
  country, quantity * price AS revenue, CAST(invoice_ts AS DATE) AS invoice_date,
  CAST(year(invoice_ts) AS INTEGER) AS invoice_year
FROM (SELECT * FROM lines_sheet1 UNION ALL SELECT * FROM lines_sheet2)"""

KNOWN_CUSTOMER_LINES_SQL = PREPARED_LINES_SQL + "\nWHERE customer_id IS NOT NULL"


def consolidate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table free of double counting: lines that both sheets hold count once, and countries are
    spelled as in the coordinates table. Written partitioned by year, replacing the earlier table."""
    raw = without_shared_copies(*read_sheets(spark, source_dir))
    lines = add_derived_columns(type_raw_lines(with_listed_countries(raw, read_coords(spark, source_dir))))
    path = prepared_output_path(spark, source_dir, "consolidated")
    write_prepared(lines, path, "parquet")
    return read_prepared(spark, path)


CONSOLIDATED_LINES_SQL = """
WITH numbered AS (
  SELECT *, 1 AS sheet, ROW_NUMBER() OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country) AS copy FROM lines_sheet1
  UNION ALL
  SELECT *, 2 AS sheet, ROW_NUMBER() OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country) AS copy FROM lines_sheet2),
kept AS (SELECT DISTINCT * EXCLUDE (sheet) FROM numbered),
listed AS (SELECT lower(trim(country)) AS k, MIN(country) AS name FROM country_coords GROUP BY 1)
SELECT invoice, stock_code, description, quantity, invoice_ts, price, CAST(customer_id AS BIGINT) AS customer_id,
  COALESCE(name, trim(country)) AS country, quantity * price AS revenue, CAST(invoice_ts AS DATE) AS invoice_date,
  CAST(year(invoice_ts) AS INTEGER) AS invoice_year
FROM kept LEFT JOIN listed ON k = lower(trim(country))"""
