"""Readers for the Parquet tables of a table folder.

Every reader takes the folder as an argument and applies an explicit schema,
so that column pruning and filter push-down reach the Parquet scan and no
inference job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schema import COORDS_SCHEMA, FEED_SCHEMA, RAW_SHEET_SCHEMA

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_role", T.StringType()),
        T.StructField("view_name", T.StringType()),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("file_type", T.StringType()),
        T.StructField("search_text", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("run_date", T.DateType()),
    ]
)

SHEET_TABLES = ("lines_sheet1", "lines_sheet2")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_sheet(spark: SparkSession, source_dir: str, sheet: int) -> DataFrame:
    """One raw sheet (1-based position) as stored: eight columns, customer id a double."""
    return read_table(spark, source_dir, SHEET_TABLES[sheet - 1], RAW_SHEET_SCHEMA)


def read_sheets(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [read_sheet(spark, source_dir, i + 1) for i in range(len(SHEET_TABLES))]


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "line_feed", FEED_SCHEMA)


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "view_requests", REQUESTS_SCHEMA)


def read_coords(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "country_coords", COORDS_SCHEMA)
