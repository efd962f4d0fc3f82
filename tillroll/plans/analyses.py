"""The fixed analyses of the sales dashboard and its SQL script, one job each.

Each job takes a Spark session and a table folder holding ``lines_sheet1`` and
``lines_sheet2`` (and, where needed, ``country_coords``), builds the prepared
lines lazily and applies one operator from :mod:`tillroll.operators.sales`.
The trend, product and map views read the stored dashboard summary instead of
the lines where there is one.
Next to each job is the same question in plain SQL over the raw tables, used
by the tests as an independent statement of the expected result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales
from tillroll.operators.selection import DEFAULT_COUNTRIES
from tillroll.plans.common import EXACT_REVENUE_SQL, REVENUE_SUM_SQL, STACKED_LINES_SQL, prepared_lines
from tillroll.plans.summary import sheet_totals
from tillroll.sources.tables import read_coords

L = STACKED_LINES_SQL
REV = REVENUE_SUM_SQL
GROSS = "quantity * price >= 0"


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue over every line."""
    return sales.total_revenue(prepared_lines(spark, source_dir))


TOTAL_REVENUE_SQL = f"SELECT {REV} AS revenue FROM {L}"


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per (description, stock_code), largest first, no limit."""
    return sales.revenue_by_product(prepared_lines(spark, source_dir))


REVENUE_BY_PRODUCT_SQL = f"""
SELECT description, stock_code, {REV} AS revenue FROM {L}
GROUP BY description, stock_code
ORDER BY revenue DESC NULLS LAST, description NULLS LAST, stock_code NULLS LAST"""


def top_countries_gross(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The five countries with the highest gross revenue."""
    return sales.top_countries(prepared_lines(spark, source_dir), k)


TOP_COUNTRIES_GROSS_SQL = f"""
SELECT country, {REV} AS revenue FROM {L} WHERE {GROSS}
GROUP BY country ORDER BY revenue DESC NULLS LAST, country NULLS LAST LIMIT 5"""


def monthly_gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per calendar month."""
    return sales.monthly_revenue(prepared_lines(spark, source_dir))


MONTHLY_GROSS_REVENUE_SQL = f"""
SELECT strftime(invoice_ts, '%Y-%m') AS month, {REV} AS revenue FROM {L} WHERE {GROSS}
GROUP BY month ORDER BY month"""


def top_customers_by_lines(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The three customers with the most lines."""
    return sales.top_customers(prepared_lines(spark, source_dir), k)


TOP_CUSTOMERS_BY_LINES_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id, COUNT(*) AS line_count FROM {L}
WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY line_count DESC, customer_id LIMIT 3"""


def gross_revenue_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per country and invoice year."""
    return sales.revenue_by_country_year(prepared_lines(spark, source_dir))


GROSS_REVENUE_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, CAST(year(invoice_ts) AS INTEGER) AS invoice_year, {REV} AS revenue FROM {L}
WHERE {GROSS} GROUP BY 1, 2 ORDER BY country NULLS LAST, invoice_year"""


def top_products_avg_revenue(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """The six products with the highest mean gross revenue per line."""
    return sales.top_products_avg_revenue(prepared_lines(spark, source_dir), k)


TOP_PRODUCTS_AVG_REVENUE_SQL = f"""
SELECT description, stock_code, {REV} / COUNT(*) AS avg_revenue FROM {L} WHERE {GROSS}
GROUP BY 1, 2 ORDER BY avg_revenue DESC NULLS LAST, description NULLS LAST, stock_code NULLS LAST LIMIT 6"""


def top_products_avg_quantity(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The three descriptions with the highest mean quantity among gross lines."""
    return sales.top_products_avg_quantity(prepared_lines(spark, source_dir), k)


TOP_PRODUCTS_AVG_QUANTITY_SQL = f"""
SELECT description, CAST(SUM(quantity) AS DOUBLE) / COUNT(quantity) AS avg_quantity FROM {L} WHERE {GROSS}
GROUP BY 1 ORDER BY avg_quantity DESC NULLS LAST, description NULLS LAST LIMIT 3"""


def daily_gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per invoice day over all countries."""
    return sales.daily_gross_revenue(prepared_lines(spark, source_dir))


DAILY_GROSS_REVENUE_SQL = f"""
SELECT CAST(invoice_ts AS DATE) AS invoice_date, {REV} AS revenue FROM {L} WHERE {GROSS}
GROUP BY 1 ORDER BY 1"""


def monthly_from_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gross revenue rolled up from the daily gross totals."""
    tx = prepared_lines(spark, source_dir)
    from tillroll.operators.selection import filter_non_negative

    return sales.monthly_from_daily(sales.daily_revenue_exact(filter_non_negative(tx)))


MONTHLY_FROM_DAILY_SQL = f"""
WITH daily AS (
  SELECT CAST(invoice_ts AS DATE) AS d, SUM({EXACT_REVENUE_SQL}) AS r FROM {L} WHERE {GROSS} GROUP BY 1)
SELECT strftime(d, '%Y-%m') AS month, CAST(SUM(r) AS DOUBLE) AS revenue FROM daily GROUP BY 1 ORDER BY 1"""


def daily_revenue_trend(
    spark: SparkSession, source_dir: str, countries: Sequence[str] | None = DEFAULT_COUNTRIES
) -> DataFrame:
    """Net revenue per day for the selected countries pooled."""
    totals = sheet_totals(spark, source_dir)
    if totals is not None:
        return sales.daily_revenue_of_totals(totals, countries)
    return sales.daily_revenue(prepared_lines(spark, source_dir), countries)


DAILY_REVENUE_TREND_SQL = f"""
SELECT CAST(invoice_ts AS DATE) AS invoice_date, {REV} AS revenue FROM {L}
WHERE country IN ('Portugal') GROUP BY 1 ORDER BY 1"""


def _units_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, or totals that stand for several lines each, from which units per product and year follow."""
    totals = sheet_totals(spark, source_dir)
    return prepared_lines(spark, source_dir) if totals is None else sales.lines_of_totals(totals)


def product_year_quantity(
    spark: SparkSession, source_dir: str, countries: Sequence[str] | None = DEFAULT_COUNTRIES
) -> DataFrame:
    """Net units per description and year over the selected countries pooled."""
    return sales.product_year_quantity(_units_by_product(spark, source_dir), countries)


PRODUCT_YEAR_QUANTITY_SQL = f"""
SELECT description, CAST(year(invoice_ts) AS INTEGER) AS invoice_year, CAST(SUM(quantity) AS BIGINT) AS year_quantity
FROM {L} WHERE country IN ('Portugal') GROUP BY 1, 2"""


def top_selling_products(
    spark: SparkSession,
    source_dir: str,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    threshold: int = 1000,
    years: Sequence[int] = (2009, 2010, 2011),
) -> DataFrame:
    """Products whose units in a year reach the threshold, one column per year."""
    return sales.top_selling_products(_units_by_product(spark, source_dir), countries, threshold, years)


TOP_SELLING_PRODUCTS_SQL = f"""
WITH cells AS (
  SELECT description, year(invoice_ts) AS y, CAST(SUM(quantity) AS BIGINT) AS q FROM {L}
  WHERE country IN ('Portugal') GROUP BY 1, 2 HAVING SUM(quantity) >= 1000)
SELECT description,
  MAX(CASE WHEN y = 2009 THEN q END) AS Y2009,
  MAX(CASE WHEN y = 2010 THEN q END) AS Y2010,
  MAX(CASE WHEN y = 2011 THEN q END) AS Y2011
FROM cells WHERE y IN (2009, 2010, 2011) GROUP BY description ORDER BY description NULLS LAST"""


def sales_by_country_map(
    spark: SparkSession, source_dir: str, countries: Sequence[str] | None = DEFAULT_COUNTRIES
) -> DataFrame:
    """One located, labelled row per selected country for the map markers."""
    totals, coords = sheet_totals(spark, source_dir), read_coords(spark, source_dir)
    if totals is not None:
        return sales.sales_by_country_of_totals(totals, coords, countries)
    return sales.sales_by_country(prepared_lines(spark, source_dir), coords, countries)


SALES_BY_COUNTRY_MAP_SQL = f"""
SELECT l.country, c.lat, c.lon, CAST(SUM(l.quantity) AS BIGINT) AS volume,
  CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS revenue,
  'Sales volume: ' || CAST(SUM(l.quantity) AS VARCHAR) || ', Total revenue: '
    || CAST(ROUND(SUM({EXACT_REVENUE_SQL}), 2) AS VARCHAR) AS label
FROM {L} l JOIN country_coords c ON l.country = c.country
WHERE l.country IN ('Portugal') GROUP BY l.country, c.lat, c.lon"""


def country_picker_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct country values in the order they first occur in time."""
    return sales.distinct_countries(prepared_lines(spark, source_dir))


COUNTRY_PICKER_CHOICES_SQL = f"""
SELECT country, MIN(invoice_ts) AS first_seen,
  CAST(ROW_NUMBER() OVER (ORDER BY MIN(invoice_ts), country NULLS LAST) AS INTEGER) AS position
FROM {L} GROUP BY country ORDER BY position"""


def top_products_per_country(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The five stock codes with the highest net revenue in each country."""
    return sales.top_products_per_country(prepared_lines(spark, source_dir), k)


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
WITH agg AS (
  SELECT country, stock_code, SUM({EXACT_REVENUE_SQL}) AS r FROM {L}
  WHERE country IS NOT NULL AND quantity * price IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY r DESC, stock_code NULLS LAST) AS rk FROM agg)
SELECT country, CAST(rk AS INTEGER) AS rank, stock_code, CAST(r AS DOUBLE) AS revenue FROM ranked WHERE rk <= 5"""


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per country and day with a trailing seven-day total."""
    return sales.rolling_revenue(prepared_lines(spark, source_dir), 7)


ROLLING_7DAY_REVENUE_SQL = f"""
WITH daily AS (
  SELECT country, CAST(invoice_ts AS DATE) AS invoice_date, COALESCE(SUM({EXACT_REVENUE_SQL}), 0) AS r
  FROM {L} WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT country, invoice_date, CAST(r AS DOUBLE) AS revenue,
  CAST(SUM(r) OVER (PARTITION BY country ORDER BY invoice_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM daily"""


def monthly_net_vs_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: net, gross and negative revenue side by side."""
    return sales.monthly_net_vs_gross(prepared_lines(spark, source_dir))


MONTHLY_NET_VS_GROSS_SQL = f"""
SELECT strftime(invoice_ts, '%Y-%m') AS month,
  CAST(COALESCE(SUM({EXACT_REVENUE_SQL}), 0) AS DOUBLE) AS net,
  CAST(COALESCE(SUM(CASE WHEN quantity * price >= 0 THEN {EXACT_REVENUE_SQL} END), 0) AS DOUBLE) AS gross,
  CAST(COALESCE(SUM(CASE WHEN quantity * price < 0 THEN {EXACT_REVENUE_SQL} END), 0) AS DOUBLE) AS negative
FROM {L} GROUP BY 1 ORDER BY 1"""


def returns_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation activity per country."""
    return sales.returns_by_country(prepared_lines(spark, source_dir))


RETURNS_BY_COUNTRY_SQL = f"""
SELECT country, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE invoice LIKE 'C%') AS cancel_lines,
  CAST(-COALESCE(SUM(quantity) FILTER (WHERE invoice LIKE 'C%'), 0) AS BIGINT) AS units_returned,
  CAST(-COALESCE(SUM({EXACT_REVENUE_SQL}) FILTER (WHERE invoice LIKE 'C%'), 0) AS DOUBLE) AS value_returned
FROM {L} GROUP BY country"""


def country_year_revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per country, one column per invoice year."""
    return sales.country_year_revenue_pivot(prepared_lines(spark, source_dir), (2009, 2010, 2011))


COUNTRY_YEAR_REVENUE_PIVOT_SQL = f"""
SELECT country,
  CAST(SUM(CASE WHEN year(invoice_ts) = 2009 THEN {EXACT_REVENUE_SQL} END) AS DOUBLE) AS Y2009,
  CAST(SUM(CASE WHEN year(invoice_ts) = 2010 THEN {EXACT_REVENUE_SQL} END) AS DOUBLE) AS Y2010,
  CAST(SUM(CASE WHEN year(invoice_ts) = 2011 THEN {EXACT_REVENUE_SQL} END) AS DOUBLE) AS Y2011
FROM {L} WHERE {GROSS} GROUP BY country"""


def revenue_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's net revenue and its share of the grand total."""
    return sales.revenue_share_by_country(prepared_lines(spark, source_dir))


REVENUE_SHARE_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT country, SUM({EXACT_REVENUE_SQL}) AS r FROM {L} GROUP BY country),
t AS (SELECT SUM(r) AS total FROM c)
SELECT country, CAST(r AS DOUBLE) AS revenue,
  CASE WHEN total <> 0 THEN CAST(r AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM c, t"""


def hourly_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and net revenue by ISO weekday and hour."""
    return sales.hourly_weekday_profile(prepared_lines(spark, source_dir))


HOURLY_WEEKDAY_PROFILE_SQL = f"""
SELECT CAST(isodow(invoice_ts) AS INTEGER) AS weekday, CAST(hour(invoice_ts) AS INTEGER) AS hour,
  COUNT(*) AS lines, {REV} AS revenue
FROM {L} GROUP BY 1, 2 ORDER BY 1, 2"""


def monthly_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and lines per month and continent."""
    return sales.monthly_revenue_by_region(prepared_lines(spark, source_dir), read_coords(spark, source_dir))


MONTHLY_REVENUE_BY_REGION_SQL = f"""
WITH r AS (SELECT DISTINCT country, region_name FROM country_coords WHERE country IS NOT NULL)
SELECT strftime(l.invoice_ts, '%Y-%m') AS month, r.region_name,
  CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM {L} l LEFT JOIN r ON l.country = r.country GROUP BY 1, 2"""
