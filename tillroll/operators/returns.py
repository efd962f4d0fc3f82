"""Tracing returned lines to the sales they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETURN_COLUMNS = ["invoice", "stock_code", "customer_id", "invoice_ts", "quantity", "revenue"]


def trace_returns(lines: DataFrame) -> DataFrame:
    """Every cancellation line with the latest earlier sale of that product to that customer.

    Among sales at the same time the greatest invoice number wins.  A return of an
    unknown customer, or one without an earlier sale, has a null sale.

    The search runs in two steps so that no customer's whole history meets in one
    task: within a day first, then over one row per day for the days before."""
    cancelled = F.col("invoice").startswith("C")
    known = lines.where(F.col("customer_id").isNotNull())
    sale = F.struct(F.col("invoice_ts").alias("sale_ts"), F.col("invoice").alias("sale_invoice"))
    sales = (
        known.where(~cancelled & (F.col("quantity") > 0))
        .select("customer_id", "stock_code", "invoice_date", "invoice_ts", sale.alias("sale"))
        .distinct()
    )
    returns = known.where(cancelled).select("invoice_date", *RETURN_COLUMNS)

    key = ["customer_id", "stock_code"]
    days = (
        sales.groupBy(*key, "invoice_date")
        .agg(F.max("sale").alias("sale"))
        .unionByName(returns.select(*key, "invoice_date").distinct(), allowMissingColumns=True)
        .groupBy(*key, "invoice_date")
        .agg(F.max("sale").alias("sale"))
    )
    before = Window.partitionBy(*key).orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(*key, "invoice_date", F.last("sale", ignorenulls=True).over(before).alias("earlier"))

    # At equal times sales come first, the greatest invoice last among them.
    so_far = (
        Window.partitionBy(*key, "invoice_date")
        .orderBy("invoice_ts", F.asc_nulls_last("sale"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    same_day = (
        sales.unionByName(returns.withColumn("returned", F.lit(True)), allowMissingColumns=True)
        .withColumn("sale", F.last("sale", ignorenulls=True).over(so_far))
        .where("returned")
    )
    found = same_day.join(earlier, [*key, "invoice_date"], "left").withColumn("sale", F.coalesce("sale", "earlier"))
    unknown = lines.where(cancelled & F.col("customer_id").isNull()).select(*RETURN_COLUMNS)
    return found.select(*RETURN_COLUMNS, "sale.sale_invoice", "sale.sale_ts").unionByName(unknown, allowMissingColumns=True)
