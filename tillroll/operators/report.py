"""Statistics of the report's daily revenue table.

The report works on daily totals (one row per day of the selection), which
is bounded by the length of the calendar, so exact percentiles are safe
here.  For the lines themselves, :mod:`tillroll.operators.order_statistics`
gives the same summary and :mod:`tillroll.operators.approx` a sketch of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import exact_revenue, round_display
from tillroll.operators.selection import select_numeric

SUMMARY_COLUMNS = ["column_name", "min", "q1", "median", "mean", "q3", "max", "nulls"]


def daily_report_table(lines: DataFrame) -> DataFrame:
    """Per calendar day: ``revenue`` as an exact decimal sum of the day's lines (nulls skipped)."""
    return lines.groupBy("invoice_date").agg(F.sum(exact_revenue()).alias("revenue"))


def numeric_view(df: DataFrame, column: str):
    """(value as double for order statistics, exact value for the mean)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        days = F.unix_date(F.col(column))
        return days.cast("double"), days.cast("decimal(38,6)")
    if isinstance(dtype, T.DecimalType):
        return F.col(column).cast("double"), F.col(column)
    return F.col(column).cast("double"), F.col(column).cast("double")


def summary_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Six-number summary per column: min, interpolated quartiles, mean, max and nulls.

    ``columns`` defaults to every numeric and date column of ``df``.

    Quartiles follow linear interpolation between order statistics at position
    1 + p(n-1). Dates are summarised as days since 1970-01-01. One aggregation
    pass computes every column; the result is unpivoted to one row per column."""
    if columns is None:
        columns = [
            f.name for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.DateType))
        ]
    aggs = []
    for c in columns:
        as_double, exact = numeric_view(df, c)
        aggs += [
            F.min(as_double).alias(f"{c}__min"),
            F.percentile(as_double, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.try_divide(F.sum(exact).cast("double"), F.count(exact).cast("double")).alias(f"{c}__mean"),
            F.max(as_double).alias(f"{c}__max"),
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__nulls"),
        ]
    wide = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q1"),
            F.col(f"{c}__q")[1].alias("median"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__q")[2].alias("q3"),
            F.col(f"{c}__max").alias("max"),
            F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*per_column)))


def histogram_bins(value: Column, lowest: Column, width: float) -> tuple[Column, Column]:
    """Origin of the histogram whose least value is ``lowest``, and the bin number of ``value``."""
    w = F.lit(float(width))
    origin = (F.floor(lowest / w - F.lit(0.5)) + F.lit(0.5)) * w
    return origin, F.greatest(F.ceil((value - origin) / w) - F.lit(1), F.lit(0))


def histogram(df: DataFrame, column: str = "revenue", width: float = 1.0) -> DataFrame:
    """Fixed-width histogram, bins closed on the right, the minimum in the first bin.

    The origin ``o`` is the greatest (k + 1/2) * width not above the minimum;
    bin i covers (o + i*w, o + (i+1)*w]. Only non-empty bins are returned.  The
    minimum is a scalar subquery evaluated once, not a join."""
    values = df.filter(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_x"))
    w = F.lit(float(width))
    origin, index = histogram_bins(F.col("_x"), values.select(F.min("_x")).scalar(), width)
    return (
        values.groupBy(index.alias("_i"))
        .agg(F.count(F.lit(1)).alias("day_count"))
        .select((origin + (F.col("_i") + F.lit(0.5)) * w).alias("bin_center"), "day_count")
        .orderBy("bin_center")
    )


def column_means(df: DataFrame, digits: int = 2) -> DataFrame:
    """Mean of each numeric column (dates do not count), rounded half to even.

    No numeric column gives no rows."""
    numeric = select_numeric(df)
    if not numeric.columns:
        return df.sparkSession.createDataFrame([], "column_name string, mean double")
    aggs = [
        round_display(
            F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c)).cast("double")), digits
        ).alias(c)
        for c in numeric.columns
    ]
    wide = numeric.agg(*aggs)
    return wide.unpivot([], numeric.columns, "column_name", "mean").select(
        "column_name", F.col("mean").cast("double")
    )


def revenue_report(
    daily: DataFrame, countries: list[str] | None, currencies: dict[str, str] | None = None, width: float = 1.0
) -> dict:
    """The three report tables of a selection's daily revenue table, and its currency label.

    ``daily`` is (invoice_date, revenue) with one row per day; cache it when all
    three tables are computed."""
    from tillroll.functions.labels import DEFAULT_CURRENCIES, UNKNOWN_CURRENCY

    mapping = DEFAULT_CURRENCIES if currencies is None else currencies
    names = list(countries or [])
    label = mapping.get(names[0], UNKNOWN_CURRENCY) if len(names) == 1 else UNKNOWN_CURRENCY
    return {
        "currency": label,
        "summary": summary_stats(daily, ["invoice_date", "revenue"]),
        "histogram": histogram(daily, "revenue", width),
        "means": column_means(daily),
    }
