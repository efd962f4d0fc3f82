"""Six-number summary of tables too large for one task to hold a column's distinct values.

Equal values are counted first.  The counted values are put in order over many tasks, and each
task reports only how many rows it holds between which values.  These range counts tell where
the quartiles lie, and only the values of those ranges are looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.report import SUMMARY_COLUMNS, numeric_view
from tillroll.session import written

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` of each distinct value (as a double, nulls included) of each column, in one pass."""
    values = [F.struct(F.lit(c).alias("column_name"), numeric_view(df, c)[0].alias("value")) for c in columns]
    return df.select(F.inline(F.array(*values))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def range_counts(counts: DataFrame) -> DataFrame:
    """Ranges of neighbouring values (``low`` to ``high``) with their rows, the rows ``before`` them and in ``total``."""
    ordered = counts.repartitionByRange("column_name", "value").withColumn("_range", F.spark_partition_id())
    ranges = ordered.groupBy("column_name", "_range").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("rows").alias("rows")
    )
    column = Window.partitionBy("column_name")  # one row for each task that ordered values
    return ranges.withColumns(
        {"before": F.sum("rows").over(column.orderBy("low")) - F.col("rows"), "total": F.sum("rows").over(column)}
    )


def quartiles(counts: DataFrame) -> DataFrame:
    """``q1``, ``median`` and ``q3`` per column, interpolated between the two rows next to each position."""
    wanted = []
    for name, share in QUARTILES.items():
        position = F.lit(share) * (F.col("total") - 1)
        part = position - F.floor(position)
        for rank, weight in ((F.floor(position), 1 - part), (F.ceil(position), part)):
            wanted.append(F.struct(F.lit(name).alias("name"), F.lit(len(wanted)).alias("wanted"), rank.alias("rank"), weight.alias("weight")))
    held = range_counts(counts).select("column_name", "low", "high", "before", "rows", F.inline(F.array(*wanted)))
    held = held.filter((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("rows"))).drop("rows")
    # six rows for each column
    near = counts.join(F.broadcast(held), "column_name").filter(F.col("value").between(F.col("low"), F.col("high")))
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("column_name", "wanted").orderBy("value"))
    found = (
        near.withColumn("_upto", upto)
        .filter(F.col("_upto") > F.col("rank"))
        .groupBy("column_name", "name", "wanted", "weight")
        .agg(F.min("value").alias("value"))
    )
    weighted = F.col("value") * F.col("weight")
    return found.groupBy("column_name").agg(*[F.sum(F.when(F.col("name") == q, weighted)).alias(q) for q in QUARTILES])


def summarise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum, exact quartiles, mean, maximum and nulls of each column, as
    :func:`tillroll.operators.report.summary_stats` gives them for small tables."""
    counts = written(value_counts(df, columns), "value-counts")
    known = counts.filter(F.col("value").isNotNull())
    ends = counts.groupBy("column_name").agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.try_divide(F.sum(F.col("value") * F.col("rows")), F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))).alias("mean"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    found = names.join(ends, "column_name", "left").join(quartiles(known), "column_name", "left")
    return found.fillna(0, ["nulls"]).select(*SUMMARY_COLUMNS)
