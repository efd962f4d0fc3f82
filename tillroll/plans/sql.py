"""SQL over the prepared lines, exposed as the table ``transactions``.

The view uses our column names (``invoice``, ``stock_code``, ``revenue``,
``invoice_date``, ...).  Parameters are bound with named markers
(``:name``), never pasted into the text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.common import prepared_lines
from tillroll.session import written

# Exact revenue total of a group (decimal sum, returned as a double).
EXACT_SUM = "CAST(SUM(CAST(price AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(10,0))) AS DOUBLE)"

_EXACT = "CAST(price AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(10,0))"

# All that the analysis script asks about, in one pass over the lines: net and gross revenue and lines for
# everything (``grouped_by`` 'all') and per product, country, day, month and customer.
SCRIPT_TOTALS = f"""
SELECT CASE WHEN GROUPING(stock_code) = 0 THEN 'product' WHEN GROUPING(country) = 0 THEN 'country'
    WHEN GROUPING(invoice_date) = 0 THEN 'day' WHEN GROUPING(month) = 0 THEN 'month'
    WHEN GROUPING(customer_id) = 0 THEN 'customer' ELSE 'all' END AS grouped_by,
  description, stock_code, country, invoice_date, month, customer_id,
  CAST(SUM({_EXACT}) AS DOUBLE) AS net, CAST(SUM({_EXACT}) FILTER (WHERE revenue >= 0) AS DOUBLE) AS gross,
  COUNT(*) FILTER (WHERE revenue >= 0) AS gross_lines, COUNT(*) AS lines
FROM (SELECT *, substring(invoice_date, 1, 7) AS month FROM transactions)
GROUP BY GROUPING SETS ((), (description, stock_code), (country), (invoice_date), (month), (customer_id))"""

# The analysis script: its questions asked in turn of these totals, from the grand total to the top customers.
ANALYSIS_SCRIPT = [
    ("total_revenue", "SELECT net AS revenue FROM {totals} WHERE grouped_by = 'all'"),
    (
        "revenue_by_product",
        "SELECT description, stock_code, net AS revenue FROM {totals} WHERE grouped_by = 'product' "
        "ORDER BY revenue DESC NULLS LAST",
    ),
    (
        "top_countries",
        "SELECT country, gross AS revenue FROM {totals} WHERE grouped_by = 'country' AND gross_lines > 0 "
        "ORDER BY revenue DESC NULLS LAST, country NULLS LAST LIMIT 5",
    ),
    (
        "daily_gross_revenue",
        "SELECT invoice_date, gross AS revenue FROM {totals} WHERE grouped_by = 'day' AND gross_lines > 0 ORDER BY invoice_date",
    ),
    (
        "monthly_gross_revenue",
        "SELECT month, gross AS revenue FROM {totals} WHERE grouped_by = 'month' AND gross_lines > 0 ORDER BY month",
    ),
    (
        "top_customers",
        "SELECT customer_id, lines AS line_count FROM {totals} WHERE grouped_by = 'customer' AND customer_id IS NOT NULL "
        "ORDER BY line_count DESC, customer_id LIMIT 3",
    ),
]


def register_transactions(tx: DataFrame, name: str = "transactions") -> None:
    """Expose prepared lines as a temporary view for SQL text."""
    tx.createOrReplaceTempView(name)


def sql_query(tx: DataFrame, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL text against ``tx`` registered as ``transactions``."""
    register_transactions(tx)
    return tx.sparkSession.sql(text, args or {})


def ad_hoc_sql_on_transactions(
    spark: SparkSession, source_dir: str, text: str | None = None, args: dict | None = None
) -> DataFrame:
    """Answer SQL text given at run time; by default the gross revenue per country and year."""
    text = text or (
        f"SELECT country, invoice_year, {EXACT_SUM} AS revenue, COUNT(*) AS lines FROM transactions "
        "WHERE revenue >= :floor GROUP BY country, invoice_year"
    )
    return sql_query(prepared_lines(spark, source_dir), text, args if args is not None else {"floor": 0})


def sql_script_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the analysis script and return its answers in turn as one table.

    Each answer row is kept as JSON text with its step number and question name.  The lines are
    read once for all questions."""
    totals = written(sql_query(prepared_lines(spark, source_dir), SCRIPT_TOTALS), "script-totals")
    parts = []
    for step, (name, text) in enumerate(ANALYSIS_SCRIPT, start=1):
        answer = spark.sql(text, totals=totals)
        parts.append(
            answer.select(
                F.lit(step).alias("step"),
                F.lit(name).alias("question"),
                F.to_json(F.struct(*answer.columns)).alias("answer"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
