"""The stored fact table that the analyses read instead of preparing the sheets anew.

It has two parts.  The sheets' prepared lines are partitioned by year and, within
a year, clustered by country and day, so a query for some countries, days or years
skips the partitions, row groups and pages that hold none of them.  A large country
spreads over many files, each with days of its own.  The accepted events of the
online feed are appended beside them, each once.

The part of the sheets is named after the files it was built from, so lines of
sheets that changed since are never taken for the present ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.prepare import prepare
from tillroll.schema import PREPARED_COLUMNS, PREPARED_SCHEMA
from tillroll.session import lasting_dir
from tillroll.sources.folders import content_tag, path_exists, rename_path
from tillroll.sources.tables import SHEET_TABLES, read_sheets, table_path

CLUSTERED_BY = ["invoice_year", "country", "invoice_date"]
GROUP_ROWS = 100_000  # rows of a row group at most, the least that a query can skip besides pages


def store_path(spark: SparkSession, source_dir: str) -> str:
    """Folder of the store that belongs to a table folder, the same in every session."""
    return lasting_dir(spark, "lines", source_dir)


def sheets_tag(spark: SparkSession, source_dir: str) -> str:
    return content_tag(spark, [table_path(source_dir, name) for name in SHEET_TABLES])


def stored_sheets_path(spark: SparkSession, source_dir: str) -> str:
    return f"{store_path(spark, source_dir)}/sheets-{sheets_tag(spark, source_dir)}"


def feed_path(spark: SparkSession, source_dir: str) -> str:
    """Folder of the feed's events in the store."""
    return f"{store_path(spark, source_dir)}/feed"


def write_clustered(lines: DataFrame, path: str) -> None:
    """Write prepared lines by year, with neighbouring countries and days in the same row groups."""
    clustered = lines.repartitionByRange(*CLUSTERED_BY).sortWithinPartitions(*CLUSTERED_BY)
    clustered.write.partitionBy("invoice_year").option("parquet.block.row.count.limit", GROUP_ROWS).parquet(path)


def build_line_store(spark: SparkSession, source_dir: str) -> str:
    """Store the sheets' prepared lines unless they are stored already; returns their folder.

    They are written aside and shown to readers by one rename."""
    target = stored_sheets_path(spark, source_dir)
    if not path_exists(spark, target):
        staging = f"{store_path(spark, source_dir)}/staging-{uuid.uuid4().hex}"
        write_clustered(prepare(*read_sheets(spark, source_dir)), staging)
        rename_path(spark, staging, target)
    return target


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREPARED_SCHEMA).parquet(path).select(*PREPARED_COLUMNS)


def stored_lines(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The stored lines of the present sheets, None if they aren't stored."""
    path = stored_sheets_path(spark, source_dir)
    return read_prepared(spark, path) if path_exists(spark, path) else None


def store_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the prepared lines for all later analyses; returns the lines, days and files of every country and year."""
    path = build_line_store(spark, source_dir)
    return (
        spark.read.schema(PREPARED_SCHEMA)
        .parquet(path)
        .groupBy("country", "invoice_year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.countDistinct("_metadata.file_name").alias("files"),
        )
    )
