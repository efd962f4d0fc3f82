"""Quartiles from range counts equal those of one task holding all values."""

import pytest

from tests.helpers import same_rows, spark_rows
from tillroll.operators.order_statistics import range_counts, summarise_columns, value_counts
from tillroll.operators.report import summary_stats

COLUMNS = "a double, b int, c double, d double"


@pytest.fixture
def many_ranges(spark):
    """Small tables too are put in order by several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_summary_equals_that_of_a_small_table(spark, many_ranges):
    """One value fills a third of column a; c has nulls, d nothing else."""
    rows = [(0.25 if i % 3 else float(i * 37 % 1001), -i, None if i % 5 else i / 8, None) for i in range(3001)]
    assert range_counts(value_counts(spark.createDataFrame(rows, COLUMNS), ["b"])).count() > 2
    for size in (3001, 4, 2, 1):
        df = spark.createDataFrame(rows[:size], COLUMNS)
        want = spark_rows(summary_stats(df, list("abcd")))
        assert same_rows(spark_rows(summarise_columns(df, list("abcd"))), want) is None, size


def test_empty_table_has_a_row_for_each_column(spark):
    found = spark_rows(summarise_columns(spark.createDataFrame([], COLUMNS), ["a", "b"]))
    assert sorted(found) == [("a", None, None, None, None, None, None, 0), ("b", None, None, None, None, None, None, 0)]
