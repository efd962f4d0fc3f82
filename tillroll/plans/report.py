"""The downloadable report of a country selection.

All three report tables are computed over the *daily* revenue table of the
selection (one row per day), which is cached once and shared."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import currency_label
from tillroll.operators import order_statistics, report
from tillroll.operators.selection import DEFAULT_COUNTRIES, filter_countries
from tillroll.plans.common import EXACT_REVENUE_SQL, STACKED_LINES_SQL, prepared_lines

L = STACKED_LINES_SQL


def selection_daily_table(spark: SparkSession, source_dir: str, countries: Sequence[str] | None) -> DataFrame:
    """(invoice_date, revenue as exact decimal) for the selection."""
    return report.daily_report_table(filter_countries(prepared_lines(spark, source_dir), countries))


def report_summary_stats(
    spark: SparkSession, source_dir: str, countries: Sequence[str] | None = DEFAULT_COUNTRIES
) -> DataFrame:
    """Six-number summary of the date and revenue columns of the daily table."""
    daily = selection_daily_table(spark, source_dir, countries)
    return report.summary_stats(daily, ["invoice_date", "revenue"])


_DAILY_SQL = f"""daily AS (
  SELECT CAST(invoice_ts AS DATE) AS invoice_date, SUM({EXACT_REVENUE_SQL}) AS revenue
  FROM {L} WHERE country IN ('Portugal') GROUP BY 1)"""

REPORT_SUMMARY_STATS_SQL = f"""
WITH {_DAILY_SQL},
v AS (SELECT CAST(date_diff('day', DATE '1970-01-01', invoice_date) AS DOUBLE) AS d,
             CAST(date_diff('day', DATE '1970-01-01', invoice_date) AS DECIMAL(38,6)) AS dx,
             CAST(revenue AS DOUBLE) AS r, revenue AS rx FROM daily)
SELECT 'invoice_date' AS column_name, MIN(d) AS min, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
  CAST(SUM(dx) AS DOUBLE) / COUNT(dx) AS mean, quantile_cont(d, 0.75) AS q3, MAX(d) AS max,
  COUNT(*) FILTER (WHERE d IS NULL) AS nulls FROM v
UNION ALL
SELECT 'revenue', MIN(r), quantile_cont(r, 0.25), quantile_cont(r, 0.5), CAST(SUM(rx) AS DOUBLE) / COUNT(rx),
  quantile_cont(r, 0.75), MAX(r), COUNT(*) FILTER (WHERE r IS NULL) FROM v"""


def line_summary_stats(spark: SparkSession, source_dir: str, countries: Sequence[str] | None = None) -> DataFrame:
    """Six-number summary of date, quantity, price and revenue over the lines themselves, by default all of them."""
    lines = prepared_lines(spark, source_dir)
    if countries is not None:
        lines = filter_countries(lines, countries)
    return order_statistics.summarise_columns(lines, ["invoice_date", "quantity", "price", "revenue"])


LINE_SUMMARY_STATS_SQL = f"""
WITH v AS (
  UNPIVOT (SELECT CAST(date_diff('day', DATE '1970-01-01', CAST(invoice_ts AS DATE)) AS DOUBLE) AS invoice_date,
             CAST(quantity AS DOUBLE) AS quantity, price, quantity * price AS revenue FROM {L})
  ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, MIN(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  fsum(value) / COUNT(value) AS mean, quantile_cont(value, 0.75) AS q3, MAX(value) AS max,
  (SELECT COUNT(*) FROM {L}) - COUNT(value) AS nulls
FROM v GROUP BY column_name"""


def report_histogram(
    spark: SparkSession, source_dir: str, countries: Sequence[str] | None = DEFAULT_COUNTRIES, width: float = 1.0
) -> DataFrame:
    """Fixed-width histogram of the selection's daily revenue."""
    return report.histogram(selection_daily_table(spark, source_dir, countries), "revenue", width)


REPORT_HISTOGRAM_SQL = f"""
WITH {_DAILY_SQL},
v AS (SELECT CAST(revenue AS DOUBLE) AS x FROM daily WHERE revenue IS NOT NULL),
o AS (SELECT (floor(MIN(x) / 1.0 - 0.5) + 0.5) * 1.0 AS o FROM v)
SELECT o + (greatest(ceil((x - o) / 1.0) - 1, 0) + 0.5) * 1.0 AS bin_center, COUNT(*) AS day_count
FROM v, o GROUP BY 1 ORDER BY 1"""


def report_column_means(
    spark: SparkSession, source_dir: str, countries: Sequence[str] | None = DEFAULT_COUNTRIES
) -> DataFrame:
    """Mean of each numeric column of the daily table, rounded half to even."""
    daily = selection_daily_table(spark, source_dir, countries)
    return report.column_means(daily)


REPORT_COLUMN_MEANS_SQL = f"""
WITH {_DAILY_SQL}
SELECT 'revenue' AS column_name, round_even(CAST(SUM(revenue) AS DOUBLE) / COUNT(revenue), 2) AS mean FROM daily"""


def selection_report(
    spark: SparkSession,
    source_dir: str,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    run_date: date | None = None,
    currencies: dict[str, str] | None = None,
) -> DataFrame:
    """The report of a selection as one long table.

    Sections: ``header`` (currency label and date), ``summary`` (one row per
    statistic and column), ``histogram`` (one row per bin) and ``means``.  The
    daily table is computed once and cached for the three statistics."""
    run_date = run_date or date.today()
    daily = selection_daily_table(spark, source_dir, countries).cache()
    names = list(countries or [])
    header = spark.range(1).select(
        F.lit("header").alias("section"),
        F.lit("currency").alias("item"),
        F.lit(None).cast("double").alias("value"),
        currency_label(F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>"), currencies).alias(
            "text"
        ),
    ).unionByName(
        spark.range(1).select(
            F.lit("header").alias("section"),
            F.lit("run_date").alias("item"),
            F.lit(None).cast("double").alias("value"),
            F.lit(run_date.isoformat()).alias("text"),
        )
    )
    stats = report.summary_stats(daily, ["invoice_date", "revenue"])
    summary = stats.select(
        F.lit("summary").alias("section"),
        F.explode(
            F.array(
                *[
                    F.struct(F.concat_ws(".", "column_name", F.lit(s)).alias("item"), F.col(s).cast("double").alias("value"))
                    for s in ["min", "q1", "median", "mean", "q3", "max", "nulls"]
                ]
            )
        ).alias("kv"),
    ).select("section", "kv.item", "kv.value", F.lit(None).cast("string").alias("text"))
    hist = report.histogram(daily, "revenue", 1.0).select(
        F.lit("histogram").alias("section"),
        F.col("bin_center").cast("string").alias("item"),
        F.col("day_count").cast("double").alias("value"),
        F.lit(None).cast("string").alias("text"),
    )
    means = report.column_means(daily).select(
        F.lit("means").alias("section"), F.col("column_name").alias("item"), F.col("mean").alias("value"),
        F.lit(None).cast("string").alias("text"),
    )
    return header.unionByName(summary).unionByName(hist).unionByName(means)
