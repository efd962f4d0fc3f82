"""Extracts of a country selection for download."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.selection import DEFAULT_COUNTRIES, filter_countries
from tillroll.plans.common import prepared_lines
from tillroll.schema import PREPARED_SCHEMA
from tillroll.session import fresh_dir, shared_dir
from tillroll.sources.files import PREPARED_HEADERS, scan_prepared_csv, write_csv
from tillroll.sources.workbook import scan_workbooks, write_workbooks


def export_name(countries: Sequence[str] | None, run_date: date, extension: str) -> str:
    """The listed names joined by '-' in list order, '-', the run date, '.', extension."""
    return f"{'-'.join(countries or [])}-{run_date.isoformat()}.{extension}"


def export_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the extracts of one table folder; an export of the same name
    replaces the earlier one."""
    tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tillroll/exports/{tag}"


def export_csv(
    tx: DataFrame, countries: Sequence[str] | None, out_dir: str, run_date: date
) -> str:
    """Write all prepared columns of the selection's lines as headed CSV into the
    folder ``out_dir/<name>`` (replacing it) and return that path."""
    path = f"{out_dir.rstrip('/')}/{export_name(countries, run_date, 'csv')}"
    write_csv(filter_countries(tx, countries), path, PREPARED_HEADERS)
    return path


def selection_export_csv(
    spark: SparkSession,
    source_dir: str,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    run_date: date | None = None,
) -> DataFrame:
    """Export the selection as CSV and return the rows read back from the export."""
    path = export_csv(
        prepared_lines(spark, source_dir), countries, export_root(spark, source_dir), run_date or date.today()
    )
    return scan_prepared_csv(spark, path)


SELECTION_EXPORT_CSV_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_ts, price, CAST(customer_id AS BIGINT) AS customer_id,
  country, quantity * price AS revenue, CAST(invoice_ts AS DATE) AS invoice_date,
  CAST(year(invoice_ts) AS INTEGER) AS invoice_year
FROM (SELECT * FROM lines_sheet1 UNION ALL SELECT * FROM lines_sheet2) WHERE country IN ('Portugal')"""


def export_workbooks(tx: DataFrame, countries: Sequence[str] | None, out_dir: str, run_date: date) -> tuple[str, DataFrame]:
    """Write the selection's prepared lines as workbooks under ``out_dir/<name>``
    (one or more per partition, each sheet within the row limit) and a manifest
    of (path, rows) in its ``_manifest`` folder. Returns the folder and the manifest."""
    folder = f"{out_dir.rstrip('/')}/{export_name(countries, run_date, 'xlsx')}"
    manifest = write_workbooks(filter_countries(tx, countries), folder, PREPARED_HEADERS)
    manifest.write.mode("overwrite").parquet(f"{folder}/_manifest")
    spark = tx.sparkSession
    return folder, spark.read.parquet(f"{folder}/_manifest")


def selection_export_workbook(
    spark: SparkSession,
    source_dir: str,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    run_date: date | None = None,
) -> DataFrame:
    """Export the selection as workbooks into a new run folder and return the rows read back."""
    folder, _ = export_workbooks(
        prepared_lines(spark, source_dir), countries, fresh_dir(spark, "workbook-exports"), run_date or date.today()
    )
    return scan_workbooks(spark, folder, PREPARED_SCHEMA, sheets=(1,)).drop("sheet")


SELECTION_EXPORT_WORKBOOK_SQL = SELECTION_EXPORT_CSV_SQL
