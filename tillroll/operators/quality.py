"""Data-quality checks of the stacked raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.prepare import union_periods
from tillroll.schema import RAW_COLUMNS


def duplicate_line_groups(raw_stacked: DataFrame) -> DataFrame:
    """Groups of identical rows (all eight columns, null equal to null) with two or
    more members, and their size. Grouping treats nulls as equal."""
    return (
        raw_stacked.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def cross_sheet_overlap(sheet1: DataFrame, sheet2: DataFrame) -> DataFrame:
    """Row values present in both sheets with their number of copies in each.

    One tagged union and one grouping: no join, so null-equal matching comes for
    free and each side is shuffled once."""
    tagged = union_periods(
        sheet1.select(*RAW_COLUMNS).withColumn("_sheet", F.lit(1)),
        sheet2.select(*RAW_COLUMNS).withColumn("_sheet", F.lit(2)),
    )
    return (
        tagged.groupBy(*RAW_COLUMNS)
        .agg(
            F.count(F.when(F.col("_sheet") == 1, F.lit(1))).alias("in_sheet1"),
            F.count(F.when(F.col("_sheet") == 2, F.lit(1))).alias("in_sheet2"),
        )
        .filter((F.col("in_sheet1") > 0) & (F.col("in_sheet2") > 0))
    )


def product_code_conflicts(lines: DataFrame) -> DataFrame:
    """Stock codes sold under two or more distinct non-null descriptions.

    Descriptions are first made distinct per code (a shuffle on the pair), so
    the collected set per code holds only its distinct names."""
    pairs = lines.filter(F.col("description").isNotNull()).select("stock_code", "description").distinct()
    return (
        pairs.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("description_count"), F.array_sort(F.collect_list("description")).alias("descriptions"))
        .filter(F.col("description_count") >= 2)
    )


VALIDATION_RULES = [
    "null_description",
    "null_customer",
    "null_price",
    "null_country",
    "negative_quantity",
    "zero_price",
    "negative_price",
    "cancellation",
    "padded_country",
    "unlocated_country",
    "surplus_repeat",
]


def line_validation_report(raw_stacked: DataFrame, coords: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it.

    The lines are read once: identical rows are grouped (one shuffle) with their
    count ``n``, each group is flagged as located or not by joining the distinct
    coordinate names, and a single aggregation over the groups sums ``n`` per
    rule; surplus repeats are the sum of ``n - 1``."""
    groups = raw_stacked.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    names = coords.filter(F.col("country").isNotNull()).select("country").distinct().withColumn("_located", F.lit(True))
    flagged = groups.join(names, "country", "left")

    def _rows(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    rules = {
        "null_description": F.col("description").isNull(),
        "null_customer": F.col("customer_id").isNull(),
        "null_price": F.col("price").isNull(),
        "null_country": F.col("country").isNull(),
        "negative_quantity": F.col("quantity") < 0,
        "zero_price": F.col("price") == 0,
        "negative_price": F.col("price") < 0,
        "cancellation": F.col("invoice").startswith("C"),
        "padded_country": F.col("country") != F.trim(F.col("country")),
        "unlocated_country": F.col("country").isNotNull() & F.col("_located").isNull(),
    }
    counts = flagged.agg(
        *[_rows(cond).alias(name) for name, cond in rules.items()],
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_repeat"),
    )
    return counts.unpivot([], VALIDATION_RULES, "rule", "violations")
