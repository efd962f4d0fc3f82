"""Invoice and customer activity.

Groupings by customer are skew-tolerant: one wholesale account may hold a
large share of lines, so every aggregate here is a combinable one (counts,
sums, min/max, sets of bounded size) that Spark pre-aggregates per partition
before the shuffle; no per-customer list of lines is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_index, month_key
from tillroll.functions.money import exact_revenue, revenue_sum


def invoice_summary(tx: DataFrame) -> DataFrame:
    """One row per invoice: line count, units, net revenue, time, customer and cancellation flag."""
    return tx.groupBy("invoice").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.min("customer_id").alias("customer_id"),
        F.col("invoice").startswith("C").alias("is_cancellation"),
    )


def known_customer_lines(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("customer_id").isNotNull())


def customer_summary(tx: DataFrame) -> DataFrame:
    """Activity of every known customer.

    Distinct invoices and countries are counted exactly.  Spark rewrites the two
    distinct counts with an Expand, keeping the shuffle keyed by customer plus
    the distinct value, so a hot customer is spread over many tasks."""
    return known_customer_lines(tx).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("invoice").alias("invoices"),
        revenue_sum().alias("revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.countDistinct("country").alias("countries"),
    )


def first_purchase(tx: DataFrame) -> DataFrame:
    """Earliest invoice time of every known customer."""
    return known_customer_lines(tx).groupBy("customer_id").agg(F.min("invoice_ts").alias("first_ts"))


def new_customers_by_month(tx: DataFrame) -> DataFrame:
    """Number of customers whose first purchase falls in each month."""
    return (
        first_purchase(tx)
        .groupBy(month_key("first_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy("month")
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Active customers per (cohort month, months since the cohort month).

    Each customer's active months are collected as a set -- bounded by the
    number of calendar months in the history, not by the customer's lines --
    so one shuffle keyed by customer yields both the cohort and the activity."""
    months = (
        known_customer_lines(tx)
        .groupBy("customer_id")
        .agg(F.collect_set(month_index("invoice_ts")).alias("_months"))
        .withColumn("_cohort", F.array_min("_months"))
    )
    active = months.select("_cohort", F.explode("_months").alias("_m"))
    cohort_text = F.format_string("%04d-%02d", F.floor(F.col("_cohort") / 12), F.col("_cohort") % 12 + 1)
    return (
        active.groupBy("_cohort", (F.col("_m") - F.col("_cohort")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(cohort_text.alias("cohort"), "months_since", "customers")
        .orderBy("cohort", "months_since")
    )


def revenue_exact_total(tx: DataFrame) -> DataFrame:
    return tx.agg(F.sum(exact_revenue()).alias("revenue"))


def customer_country_spellings(tx: DataFrame) -> DataFrame:
    """Known customers keyed in under more than one country value (exact text), with
    the sorted distinct values and the number of lines."""
    per_pair = (
        known_customer_lines(tx)
        .filter(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_pair.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("country_count"),
            F.array_sort(F.collect_list("country")).alias("countries"),
            F.sum("_n").cast("bigint").alias("lines"),
        )
        .filter(F.col("country_count") >= 2)
    )
