"""The dashboard's views for a country selection: line browser, search, column
filters, and the refresh of all views after the selection changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import format_money
from tillroll.operators import sales
from tillroll.operators.selection import (
    DEFAULT_COUNTRIES,
    SEARCHED_COLUMNS,
    filter_columns,
    filter_countries,
    page_rows,
    project_lines,
    search_rows,
)
from tillroll.plans.common import STACKED_LINES_SQL, prepared_lines
from tillroll.plans.search_index import candidate_lines
from tillroll.sources.tables import read_coords

L = STACKED_LINES_SQL

# Sort order of the line browser.
BROWSE_ORDER = ["invoice_date", "invoice", "stock_code", "description", "quantity", "price", "customer_id", "country"]

# Example parameters of the search and column-filter jobs.
EXAMPLE_SEARCH = "red heart"
EXAMPLE_RANGES = {"quantity": (1, 24), "price": (0.5, 5.0), "invoice_date": (date(2010, 6, 1), date(2011, 5, 31))}
EXAMPLE_CONTAINS = {"description": "bag", "country": "united"}


def browse_page(
    tx: DataFrame,
    countries: Sequence[str] | None,
    search: str | None,
    page: int,
    size: int,
    ranges: dict | None = None,
    contains: dict | None = None,
    order: Sequence[str] = BROWSE_ORDER,
) -> DataFrame:
    """One page of the browser over prepared lines: selection, per-column filters,
    search, the user's sort order (every other column breaks ties), money text."""
    shown = search_rows(filter_columns(project_lines(filter_countries(tx, countries)), ranges, contains), search)
    paged = page_rows(shown, list(order), page, size)
    return paged.select(
        "invoice",
        "invoice_date",
        "stock_code",
        "description",
        "quantity",
        format_money("price").alias("price_text"),
        "customer_id",
        "country",
    )


def browse_lines_page(
    spark: SparkSession,
    source_dir: str,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    search: str | None = "",
    page: int = 1,
    size: int = 5,
    ranges: dict | None = None,
    contains: dict | None = None,
    order: Sequence[str] = BROWSE_ORDER,
) -> DataFrame:
    """One page of the line browser: selection, optional filters and search, sorted, ``size`` rows."""
    return browse_page(prepared_lines(spark, source_dir), countries, search, page, size, ranges, contains, order)


def _money_text_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE (CASE WHEN {col} < 0 THEN '-' ELSE '' END) || ' €' || "
        f"format('{{:,.2f}}', CAST(ROUND(ABS(CAST({col} AS DECIMAL(18,6))), 2) AS DOUBLE)) END"
    )


BROWSE_LINES_PAGE_SQL = f"""
SELECT invoice, CAST(invoice_ts AS DATE) AS invoice_date, stock_code, description, quantity,
  {_money_text_sql("price")} AS price_text, CAST(customer_id AS BIGINT) AS customer_id, country
FROM {L} WHERE country IN ('Portugal')
ORDER BY CAST(invoice_ts AS DATE), invoice, stock_code, description, quantity, price, customer_id, country
LIMIT 5"""


def search_lines(spark: SparkSession, source_dir: str, text: str | None = EXAMPLE_SEARCH) -> DataFrame:
    """Every line in which each search term occurs in some shown column, ignoring case.

    With a search index, only the blocks of lines that may hold the terms are read."""
    lines = candidate_lines(spark, source_dir, text)
    if lines is None:
        lines = project_lines(prepared_lines(spark, source_dir))
    return search_rows(lines, text)


_TEXT_SQL = {
    "invoice": "invoice",
    "invoice_date": "strftime(CAST(invoice_ts AS DATE), '%Y-%m-%d')",
    "stock_code": "stock_code",
    "description": "description",
    "quantity": "CAST(quantity AS VARCHAR)",
    "customer_id": "CAST(CAST(customer_id AS BIGINT) AS VARCHAR)",
    "country": "country",
}


def _search_sql(text: str) -> str:
    terms = list(dict.fromkeys(t.lower() for t in text.split()))
    conds = []
    for t in terms:
        ors = " OR ".join(f"COALESCE(contains(lower({_TEXT_SQL[c]}), '{t}'), false)" for c in SEARCHED_COLUMNS)
        conds.append(f"({ors})")
    where = " AND ".join(conds) if conds else "true"
    return f"""
SELECT invoice, CAST(invoice_ts AS DATE) AS invoice_date, stock_code, description, quantity, price,
  CAST(customer_id AS BIGINT) AS customer_id, country FROM {L} WHERE {where}"""


SEARCH_LINES_SQL = _search_sql(EXAMPLE_SEARCH)


def _in_years_of(tx: DataFrame, ranges: dict) -> DataFrame:
    """Lines of the years that a range of dates touches: stored lines are partitioned by year."""
    first, last = ranges.get("invoice_date", (None, None))
    years = F.col("invoice_year")
    return tx.where((years >= first.year if first else F.lit(True)) & (years <= last.year if last else F.lit(True)))


def filter_lines_by_columns(
    spark: SparkSession,
    source_dir: str,
    ranges: dict | None = None,
    contains: dict | None = None,
) -> DataFrame:
    """The browser's per-column filters, all combined; one that isn't given filters nothing."""
    lines = _in_years_of(prepared_lines(spark, source_dir), ranges or {})
    return filter_columns(project_lines(lines), ranges or {}, contains or {})


FILTER_LINES_BY_COLUMNS_SQL = f"""
SELECT invoice, CAST(invoice_ts AS DATE) AS invoice_date, stock_code, description, quantity, price,
  CAST(customer_id AS BIGINT) AS customer_id, country FROM {L}"""

# The lines that EXAMPLE_RANGES and EXAMPLE_CONTAINS keep.
EXAMPLE_FILTERS_SQL = f"""{FILTER_LINES_BY_COLUMNS_SQL}
WHERE quantity BETWEEN 1 AND 24 AND price BETWEEN 0.5 AND 5.0
  AND CAST(invoice_ts AS DATE) BETWEEN DATE '2010-06-01' AND DATE '2011-05-31'
  AND contains(lower(description), 'bag') AND contains(lower(country), 'united')"""


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    search: str | None = "",
    page: int = 1,
    threshold: int = 1000,
) -> DataFrame:
    """Recompute the four views of a new selection from one shared filtered scan.

    The selection's lines are read once and cached.  The result holds the full rows
    of the daily trend, the top products, the line page and the map one below the
    other: ``view`` names the part, and columns that a part doesn't have are null."""
    selected = filter_countries(prepared_lines(spark, source_dir), countries).cache()
    parts = {
        "trend": sales.daily_revenue(selected, countries),
        "top_products": sales.top_selling_products(selected, countries, threshold),
        "table": browse_page(selected, countries, search, page, 5),
        "map": sales.sales_by_country(selected, read_coords(spark, source_dir), countries),
    }
    named = [rows.select(F.lit(view).alias("view"), "*") for view, rows in parts.items()]
    return reduce(lambda above, below: above.unionByName(below, allowMissingColumns=True), named)
