"""Invoice, customer, product-name and duplicate analyses, one job each,
with the same question in plain SQL over the raw tables next to each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import basket_rules, baskets, customers, products, quality, returns
from tillroll.operators.prepare import union_periods
from tillroll.plans.common import REVENUE_SUM_SQL, STACKED_LINES_SQL, prepared_lines
from tillroll.sources.tables import read_coords, read_sheets

L = STACKED_LINES_SQL
RAW_KEYS = "invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country"


def invoice_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per invoice with lines, units, net revenue, time, customer and cancellation flag."""
    return customers.invoice_summary(prepared_lines(spark, source_dir))


INVOICE_SUMMARY_SQL = f"""
SELECT invoice, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS units, {REVENUE_SUM_SQL} AS revenue,
  MIN(invoice_ts) AS first_ts, CAST(MIN(customer_id) AS BIGINT) AS customer_id, invoice LIKE 'C%' AS is_cancellation
FROM {L} GROUP BY invoice"""


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity of every known customer."""
    return customers.customer_summary(prepared_lines(spark, source_dir))


CUSTOMER_SUMMARY_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id, COUNT(*) AS line_count, COUNT(DISTINCT invoice) AS invoices,
  {REVENUE_SUM_SQL} AS revenue, MIN(invoice_ts) AS first_ts, MAX(invoice_ts) AS last_ts,
  COUNT(DISTINCT country) AS countries
FROM {L} WHERE customer_id IS NOT NULL GROUP BY 1"""


def product_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock codes sold under more than one description."""
    return quality.product_code_conflicts(union_periods(*read_sheets(spark, source_dir)))


PRODUCT_CODE_CONFLICTS_SQL = f"""
SELECT stock_code, COUNT(DISTINCT description) AS description_count,
  list_sort(list(DISTINCT description)) AS descriptions
FROM {L} WHERE description IS NOT NULL GROUP BY stock_code HAVING COUNT(DISTINCT description) >= 2"""


def duplicate_line_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows occurring more than once in the stacked sheets, with their number of copies."""
    return quality.duplicate_line_groups(union_periods(*read_sheets(spark, source_dir)))


DUPLICATE_LINE_GROUPS_SQL = f"""
SELECT {RAW_KEYS}, COUNT(*) AS copies FROM {L} GROUP BY ALL HAVING COUNT(*) >= 2"""


def cross_sheet_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row values present in both sheets, with their copies in each."""
    s1, s2 = read_sheets(spark, source_dir)
    return quality.cross_sheet_overlap(s1, s2)


CROSS_SHEET_OVERLAP_SQL = f"""
WITH a AS (SELECT {RAW_KEYS}, COUNT(*) AS in_sheet1 FROM lines_sheet1 GROUP BY ALL),
b AS (SELECT {RAW_KEYS}, COUNT(*) AS in_sheet2 FROM lines_sheet2 GROUP BY ALL)
SELECT a.invoice, a.stock_code, a.description, a.quantity, a.invoice_ts, a.price, a.customer_id, a.country,
  in_sheet1, in_sheet2
FROM a JOIN b ON a.invoice IS NOT DISTINCT FROM b.invoice AND a.stock_code IS NOT DISTINCT FROM b.stock_code
  AND a.description IS NOT DISTINCT FROM b.description AND a.quantity IS NOT DISTINCT FROM b.quantity
  AND a.invoice_ts IS NOT DISTINCT FROM b.invoice_ts AND a.price IS NOT DISTINCT FROM b.price
  AND a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.country IS NOT DISTINCT FROM b.country"""


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers made their first purchase in each month."""
    return customers.new_customers_by_month(prepared_lines(spark, source_dir))


NEW_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT strftime(f, '%Y-%m') AS month, COUNT(*) AS new_customers
FROM (SELECT customer_id, MIN(invoice_ts) AS f FROM {L} WHERE customer_id IS NOT NULL GROUP BY 1)
GROUP BY 1 ORDER BY 1"""


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts and how many of their customers were active in each later month."""
    return customers.cohort_retention(prepared_lines(spark, source_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH act AS (SELECT DISTINCT customer_id, year(invoice_ts) * 12 + month(invoice_ts) - 1 AS m
             FROM {L} WHERE customer_id IS NOT NULL),
coh AS (SELECT customer_id, MIN(m) AS c FROM act GROUP BY 1)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort, CAST(m - c AS INTEGER) AS months_since,
  COUNT(*) AS customers
FROM act JOIN coh USING (customer_id) GROUP BY c, m - c ORDER BY 1, 2"""


def product_pair_counts(spark: SparkSession, source_dir: str, min_invoices: int = 50) -> DataFrame:
    """Pairs of stock codes bought together on at least ``min_invoices`` invoices."""
    return baskets.product_pair_counts(union_periods(*read_sheets(spark, source_dir)), min_invoices)


PRODUCT_PAIR_COUNTS_SQL = f"""
WITH b AS (SELECT DISTINCT invoice, stock_code FROM {L}
           WHERE NOT starts_with(invoice, 'C') AND NOT starts_with(invoice, 'A') AND quantity > 0
             AND stock_code IS NOT NULL)
SELECT x.stock_code AS code_a, y.stock_code AS code_b, COUNT(*) AS invoices
FROM b x JOIN b y ON x.invoice = y.invoice AND x.stock_code < y.stock_code
GROUP BY 1, 2 HAVING COUNT(*) >= 50"""


def line_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of quality problems of the stacked raw lines, one row per rule."""
    return quality.line_validation_report(union_periods(*read_sheets(spark, source_dir)), read_coords(spark, source_dir))


LINE_VALIDATION_REPORT_SQL = f"""
WITH l AS {L},
c AS (SELECT
  COUNT(*) FILTER (WHERE description IS NULL) AS null_description,
  COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  COUNT(*) FILTER (WHERE price IS NULL) AS null_price,
  COUNT(*) FILTER (WHERE country IS NULL) AS null_country,
  COUNT(*) FILTER (WHERE quantity < 0) AS negative_quantity,
  COUNT(*) FILTER (WHERE price = 0) AS zero_price,
  COUNT(*) FILTER (WHERE price < 0) AS negative_price,
  COUNT(*) FILTER (WHERE starts_with(invoice, 'C')) AS cancellation,
  COUNT(*) FILTER (WHERE country <> trim(country)) AS padded_country,
  COUNT(*) FILTER (WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_coords
                                                                WHERE country IS NOT NULL)) AS unlocated_country,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM l)) AS surplus_repeat
  FROM l)
UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations"""



def customer_country_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers keyed in under more than one country value."""
    return customers.customer_country_spellings(prepared_lines(spark, source_dir))


CUSTOMER_COUNTRY_CHANGES_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id, COUNT(DISTINCT country) AS country_count,
  list_sort(list(DISTINCT country)) AS countries, COUNT(*) AS lines
FROM {L} WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT country) >= 2"""


def build_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One product code and one product name per stock code, so that spellings don't split totals."""
    return products.product_master(prepared_lines(spark, source_dir))


def find_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which product tends to join which whole basket, for bundle offers."""
    return basket_rules.basket_rules(prepared_lines(spark, source_dir))


def trace_returns_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every returned line with the sale it takes back, to charge returns to the original invoice and month."""
    return returns.trace_returns(prepared_lines(spark, source_dir))


TRACE_RETURNS_TO_SALES_SQL = f"""
WITH sales AS (
  SELECT customer_id, stock_code, invoice_ts AS sale_ts, MAX(invoice) AS sale_invoice FROM {L}
  WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND customer_id IS NOT NULL GROUP BY ALL)
SELECT r.invoice, r.stock_code, CAST(r.customer_id AS BIGINT) AS customer_id, r.invoice_ts, r.quantity,
  r.quantity * r.price AS revenue, s.sale_invoice, s.sale_ts
FROM (SELECT * FROM {L} WHERE starts_with(invoice, 'C')) r ASOF LEFT JOIN sales s
  ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.invoice_ts >= s.sale_ts"""
