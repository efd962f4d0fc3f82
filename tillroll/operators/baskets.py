"""Products bought together.

A pair can reach ``min_invoices`` only if each of its codes does, so codes
are first counted per invoice and everything below the support is dropped
(the a-priori pruning step).  The remaining codes are numbered, each invoice
becomes one ascending list of numbers, and its pairs are counted with a partial
aggregate before the shuffle, so only distinct pairs per partition cross the
network.  A list has at most as many entries as there are frequent codes,
however long the invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import written


def basket_lines(lines: DataFrame) -> DataFrame:
    """Distinct (invoice, stock_code) of sale lines: not 'C' or 'A' invoices, quantity > 0."""
    sales = lines.filter(
        ~F.col("invoice").startswith("C")
        & ~F.col("invoice").startswith("A")
        & (F.col("quantity") > 0)
        & F.col("stock_code").isNotNull()
        & F.col("invoice").isNotNull()
    )
    return sales.select("invoice", "stock_code").distinct()


def frequent_codes(baskets: DataFrame, min_invoices: int) -> DataFrame:
    """Codes present on at least ``min_invoices`` invoices."""
    return (
        baskets.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= min_invoices)
        .select("stock_code")
    )


def product_pair_counts(lines: DataFrame, min_invoices: int = 50) -> DataFrame:
    """Unordered pairs of distinct codes on at least ``min_invoices`` invoices (code_a < code_b)."""
    baskets = basket_lines(lines)
    frequent = frequent_codes(baskets, min_invoices).orderBy("stock_code")
    # numbers in the order of the codes, one row a product; stored, so that they stay the same
    codes = F.broadcast(written(frequent.withColumn("code", F.monotonically_increasing_id()), "frequent-codes"))
    numbered = baskets.join(codes, "stock_code").groupBy("invoice").agg(F.sort_array(F.collect_list("code")).alias("codes"))
    firsts = numbered.select("codes", F.posexplode("codes").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("invoices")).filter(F.col("invoices") >= min_invoices)
    return (
        counted.join(codes.select(F.col("code").alias("a"), F.col("stock_code").alias("code_a")), "a")
        .join(codes.select(F.col("code").alias("b"), F.col("stock_code").alias("code_b")), "b")
        .select("code_a", "code_b", "invoices")
    )
