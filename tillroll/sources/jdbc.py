"""Relational database access for the ``transactions`` table.

The SQL analyses expect the prepared lines in a table ``transactions`` with
the spreadsheet-style column names.  Writing replaces the table; reading
splits a numeric column into ranges so that each range is fetched by its own
task over its own connection.  The JDBC driver of the database must be on
the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import DB_HEADERS, PREPARED_COLUMNS


def write_db_table(tx: DataFrame, url: str, table: str = "transactions", properties: dict | None = None) -> None:
    """Load prepared lines into ``table``, replacing earlier content (truncate, keep the definition)."""
    out = tx.select(*[F.col(c).alias(DB_HEADERS[c]) for c in PREPARED_COLUMNS])
    out.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties or {})


def scan_db_table(
    spark: SparkSession,
    url: str,
    table: str = "transactions",
    column: str = "InvoiceYear",
    lower: int = 2009,
    upper: int = 2012,
    partitions: int = 4,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` back in ``partitions`` parallel ranges of ``column`` and map the
    column names to ours. Rows outside [lower, upper) fall into the edge ranges, so
    nothing is lost or read twice."""
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
    back = {v: k for k, v in DB_HEADERS.items()}
    return df.select(*[F.col(v).alias(back[v]) for v in DB_HEADERS.values()]).select(*PREPARED_COLUMNS)
