"""Column expressions: money text, currency labels, search and feed rules."""

import pytest
from pyspark.sql import functions as F
from tillroll.functions.money import format_money, revenue_sum
from tillroll.operators.selection import filter_columns, page_rows, search_rows


def test_format_money(spark):
    df = spark.createDataFrame([(1234.5,), (-0.125,), (0.001,), (None,), (1234567.005,)], "p double")
    got = [r[0] for r in df.select(format_money("p")).collect()]
    assert got == [" €1,234.50", "- €0.13", " €0.00", None, " €1,234,567.01"]


def test_search_needs_every_term_in_some_column(spark):
    df = spark.createDataFrame(
        [("1", "Red Mug", "Portugal"), ("2", "MUG", "red land"), ("3", "blue mug", None), ("4", None, None)],
        "invoice string, description string, country string",
    )
    cols = ["invoice", "description", "country"]
    assert sorted(r[0] for r in search_rows(df, "  mug   RED ", cols).collect()) == ["1", "2"]
    assert search_rows(df, "", cols).count() == 4
    assert sorted(r[0] for r in search_rows(df, "MUG", cols).collect()) == ["1", "2", "3"]


def test_column_filters_fail_on_null(spark):
    df = spark.createDataFrame([(1, "Mug"), (None, "mug"), (5, None)], "quantity int, description string")
    kept = filter_columns(df, {"quantity": (1, 5)}, {"description": "MU"}).collect()
    assert [tuple(r) for r in kept] == [(1, "Mug")]
    assert filter_columns(df).count() == 3


def test_pages_concatenate_to_the_sorted_table(spark):
    rows = [(i % 7, f"x{i % 3}") for i in range(23)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    pages = []
    for p in range(1, 7):
        pages += [tuple(r) for r in page_rows(df, ["a"], p, 5).collect()]
    assert pages == sorted(rows)
    assert page_rows(df, ["a"], 6, 5).count() == 0


def test_repartitioning_changes_no_total(spark):
    df = spark.range(1000).select((F.col("id") % 13).alias("k"), (F.col("id") * 0.1).alias("v"))
    a = df.groupBy("k").agg(F.sum(F.col("v").cast("decimal(18,6)")).cast("double").alias("s")).orderBy("k").collect()
    b = df.repartition(17).groupBy("k").agg(F.sum(F.col("v").cast("decimal(18,6)")).cast("double").alias("s")).orderBy("k").collect()
    assert a == b


def test_totals_count_every_price_or_fail(spark):
    lines = spark.createDataFrame([(2, 1e12), (1, 0.25), (3, None)], "quantity int, price double")
    assert lines.select(revenue_sum()).first()[0] == 2e12 + 0.25
    for price in (float("inf"), float("nan"), 1e30):
        with pytest.raises(Exception, match="price can't be summed"):
            lines.unionByName(spark.createDataFrame([(1, price)], lines.schema)).select(revenue_sum()).collect()
