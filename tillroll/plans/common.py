"""Loading the prepared lines of a table folder, and SQL fragments shared by the
plain-SQL statements of the analyses (DuckDB dialect, over the raw tables by name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.prepare import filter_missing_customers, prepare
from tillroll.plans.line_store import stored_lines
from tillroll.sources.tables import read_sheets


def prepared_lines(spark: SparkSession, source_dir: str, drop_missing_customers: bool = False) -> DataFrame:
    """The prepared lines of both raw sheets of ``source_dir`` (lazy; nothing is read yet).

    They come from the line store if it holds them, and are stacked and prepared anew otherwise."""
    stored = stored_lines(spark, source_dir)
    if stored is None:
        return prepare(*read_sheets(spark, source_dir), drop_missing_customers=drop_missing_customers)
    return filter_missing_customers(stored) if drop_missing_customers else stored


# Both sheets stacked, repeats kept.
STACKED_LINES_SQL = "(SELECT * FROM lines_sheet1 UNION ALL SELECT * FROM lines_sheet2)"

# Exact line revenue, summed as a decimal and turned into a double at the end.
EXACT_REVENUE_SQL = "(CAST(price AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(10,0)))"
REVENUE_SUM_SQL = f"CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE)"
