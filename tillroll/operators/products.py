"""One product and one name for stock codes that are keyed in differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import written


def linked_codes(names: DataFrame) -> DataFrame:
    """The smallest stock code that each code is linked with by a chain of shared names.

    ``names`` holds (stock_code, name).  Every turn a code takes the smallest product
    among the codes it shares a name with, then that product's own product, so that
    chains shorten by half and more; each turn is written, which keeps the plan short."""
    names = written(names.distinct(), "product-names")
    products = written(names.select("stock_code", F.col("stock_code").alias("product_code")).distinct(), "product-codes")
    while True:
        by_name = names.join(products, "stock_code").groupBy("name").agg(F.min("product_code").alias("via"))
        lower = names.join(by_name, "name").groupBy("stock_code").agg(F.min("via").alias("via"))
        further = products.select(F.col("stock_code").alias("via"), "product_code")
        shorter = written(lower.join(further, "via").select("stock_code", "product_code"), "product-codes")
        before = products.withColumnRenamed("product_code", "before")
        if shorter.join(before, "stock_code").where("product_code <> before").isEmpty():
            return shorter
        products = shorter


def product_master(lines: DataFrame) -> DataFrame:
    """Product code and product name of every stock code.

    Codes sold under a common name, ignoring case and extra spaces, are one product; only
    lines of positive revenue name products, since others carry stock notes.  The product
    is called what most of its lines call it."""
    described = F.col("description").isNotNull() & (F.trim("description") != "")
    used = written(
        lines.where(described & (F.col("revenue") > 0)).groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n")),
        "product-descriptions",
    )
    name = F.lower(F.regexp_replace(F.trim("description"), " +", " "))
    products = linked_codes(used.select("stock_code", name.alias("name")))
    called = (
        used.join(products, "stock_code")
        .groupBy("product_code", "description")
        .agg(F.sum("n").alias("n"))
        .groupBy("product_code")
        .agg(F.min(F.struct(-F.col("n"), "description"))["description"].alias("product_name"))
    )
    codes = lines.select("stock_code").distinct().join(products, "stock_code", "left")
    return codes.join(called, "product_code", "left").select(
        "stock_code", F.coalesce("product_code", "stock_code").alias("product_code"), "product_name"
    )
