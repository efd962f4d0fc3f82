"""Products to recommend to a customer, learned from what all customers bought."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchases(lines: DataFrame) -> DataFrame:
    """Lines by which a known customer bought something."""
    return lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & ~F.col("invoice").startswith("C"))


def recommend_products(lines: DataFrame, before: date, size: int = 10, half_life_days: int = 90) -> DataFrame:
    """The ``size`` best products that each customer hasn't bought, learned from purchases before a date.

    A product's score is its number of buyers, each weighing half as much for every
    ``half_life_days`` since they last bought it, so that discontinued products sink.

    A customer who owns m products finds the best new ones among the first m + size of
    the ranking.  Only these are compared, so the work grows with the purchases, not with
    customers times products.  The ranking itself has one row per product."""
    bought = (
        purchases(lines)
        .where(F.col("invoice_date") < F.lit(before))
        .groupBy("customer_id", "stock_code")
        .agg(F.max("invoice_date").alias("last"))
    )
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(before), "last") / half_life_days).cast("decimal(20,12)")
    scores = bought.groupBy("stock_code").agg(F.sum(weight).cast("double").alias("score"))
    ranking = scores.withColumn("place", F.row_number().over(Window.orderBy(F.desc("score"), "stock_code")))
    open_ = (
        bought.groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("int").alias("owned"))
        .select("customer_id", F.explode(F.sequence(F.lit(1), F.col("owned") + size)).alias("place"))
        .join(ranking, "place")
        .join(bought.select("customer_id", "stock_code"), ["customer_id", "stock_code"], "left_anti")
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return open_.withColumn("rank", rank).where(F.col("rank") <= size).select("customer_id", "rank", "stock_code", "score")
