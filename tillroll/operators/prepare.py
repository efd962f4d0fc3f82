"""Building the prepared fact table from raw invoice lines.

The prepared table is the raw lines of every period stacked (repeats kept),
the customer number typed as a whole number, plus three derived columns:
revenue, invoice date and invoice year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import invoice_date, invoice_year
from tillroll.functions.money import line_revenue
from tillroll.schema import PREPARED_COLUMNS, RAW_COLUMNS

BLOCK = 10_000  # copies of a row made at once


def union_periods(*dfs: DataFrame) -> DataFrame:
    """Stack period tables by column name, keeping duplicates (UNION ALL).

    Fails if the column sets differ, so a renamed column cannot slip through."""
    if not dfs:
        raise ValueError("union_periods needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def type_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw sheet columns with the customer number as a whole number."""
    return raw.select(
        *[
            (F.col(c).try_cast("bigint").alias(c) if c == "customer_id" else F.col(c))
            for c in RAW_COLUMNS
        ]
    )


def add_derived_columns(lines: DataFrame) -> DataFrame:
    """Append revenue, invoice_date and invoice_year to typed raw lines."""
    return lines.withColumns(
        {
            "revenue": line_revenue("quantity", "price"),
            "invoice_date": invoice_date("invoice_ts"),
            "invoice_year": invoice_year("invoice_ts"),
        }
    ).select(*PREPARED_COLUMNS)


def filter_missing_customers(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer number."""
    return lines.filter(F.col("customer_id").isNotNull())


def prepare(*raw: DataFrame, drop_missing_customers: bool = False) -> DataFrame:
    """Stack raw period tables and derive the prepared columns.

    By default every line is kept, anonymous ones included, which is what every
    total of the dashboard is based on; ``drop_missing_customers=True`` removes
    lines without a customer number."""
    lines = type_raw_lines(union_periods(*raw))
    if drop_missing_customers:
        lines = filter_missing_customers(lines)
    return add_derived_columns(lines)


def sort_by_time(tx: DataFrame) -> DataFrame:
    """Order lines by invoice time, missing times last (a range-partitioned global sort)."""
    return tx.orderBy(F.asc_nulls_last("invoice_ts"))


def without_shared_copies(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of two period tables that overlap, those in both counted once.

    A distinct row occurs as often as in the table that holds more copies of it: all of
    ``first`` stays, and of ``second`` the copies that go beyond it."""
    copies = (
        first.select(*RAW_COLUMNS, F.lit(-1).alias("one"))
        .unionByName(second.select(*RAW_COLUMNS, F.lit(1).alias("one")))
        .groupBy(*RAW_COLUMNS)
        .agg(F.sum("one").alias("more"))
        .where("more > 0")
    )
    # Two steps keep every array short, however often a row repeats.
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("more") - 1) / BLOCK)))
    blocks = copies.withColumn("block", block)
    size = F.least(F.lit(BLOCK), F.col("more") - F.col("block") * BLOCK).cast("int")
    extra = blocks.withColumn("copy", F.explode(F.array_repeat(F.lit(1), size)))
    return first.select(*RAW_COLUMNS).unionByName(extra.select(*RAW_COLUMNS))


def with_listed_countries(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Country names as ``listed`` spells them, ignoring case and outer spaces; others lose their outer spaces."""
    key = F.lower(F.trim("country"))
    spelled = listed.where(F.col("country").isNotNull()).groupBy(key.alias("_key")).agg(F.min("country").alias("_listed"))
    named = lines.withColumn("_key", key).join(spelled, "_key", "left")
    return named.withColumn("country", F.coalesce("_listed", F.trim("country"))).drop("_key", "_listed")
