"""An index that tells the line search which lines it need not read.

The shown columns of all lines are stored a second time, ordered by product and cut into
blocks, each a partition of its own.  Lines of one product lie together, so the words of a
name occur in few blocks.  A second table lists which three-letter pieces occur in which block.
A term can only be found in a block that holds every piece of it; Spark prunes the others
while the query runs.  The search itself then looks at the lines as without an index, so no
line is lost or added.  Names narrow a search down, the more the longer the table, since a
block then holds few products; digits hardly do, because invoice numbers hold most of them.

Both tables are named after the sheets' files: changed sheets are searched without them
until they are built anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import search_terms
from tillroll.operators.selection import SEARCHED_COLUMNS, SHOWN_COLUMNS, project_lines, text_of
from tillroll.plans.common import prepared_lines
from tillroll.plans.line_store import sheets_tag
from tillroll.schema import PREPARED_SCHEMA
from tillroll.session import lasting_dir
from tillroll.sources.folders import path_exists, rename_path

BLOCK_ROWS = 4_000_000
PIECE = 3

BLOCK_FIELD = T.StructField("block", T.IntegerType())
LINES_SCHEMA = T.StructType([*(PREPARED_SCHEMA[c] for c in SHOWN_COLUMNS), BLOCK_FIELD])
PIECES_SCHEMA = T.StructType([T.StructField("piece", T.StringType()), BLOCK_FIELD])


def index_path(spark: SparkSession, source_dir: str) -> str:
    return f"{lasting_dir(spark, 'search', source_dir)}/sheets-{sheets_tag(spark, source_dir)}"


def pieces_of(text: Column) -> Column:
    """All runs of three characters in a text."""
    starts = F.sequence(F.lit(1), F.length(text) - (PIECE - 1))
    runs = F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE)))
    return F.when(F.length(text) >= PIECE, runs).otherwise(F.array().cast("array<string>"))


def write_blocks(lines: DataFrame, path: str) -> None:
    """Store lines by product in blocks of about BLOCK_ROWS; a product with more lines fills several."""
    order = ["stock_code", "description", "invoice_date", "invoice"]
    blocks = lines.count() // BLOCK_ROWS + 1
    placed = lines.repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id())
    placed.sortWithinPartitions("block", *order).write.partitionBy("block").parquet(path)


def block_pieces(lines: DataFrame) -> DataFrame:
    """The distinct pieces of every block; equal values are cut up once per block."""
    texts = F.array(*[F.lower(text_of(lines, c)) for c in SEARCHED_COLUMNS])
    values = lines.select("block", F.explode(texts).alias("text")).filter(F.col("text").isNotNull()).distinct()
    return values.select(F.explode(pieces_of(F.col("text"))).alias("piece"), "block").distinct()


def build_search_index(spark: SparkSession, source_dir: str) -> str:
    """Build the index unless it is there; it is written aside and shown to searches by one rename."""
    target = index_path(spark, source_dir)
    if not path_exists(spark, target):
        staging = f"{lasting_dir(spark, 'search', source_dir)}/staging-{uuid.uuid4().hex}"
        write_blocks(project_lines(prepared_lines(spark, source_dir)), f"{staging}/lines")
        found = block_pieces(spark.read.schema(LINES_SCHEMA).parquet(f"{staging}/lines"))
        found.repartitionByRange("piece").sortWithinPartitions("piece").write.parquet(f"{staging}/pieces")
        rename_path(spark, staging, target)
    return target


def term_pieces(text: str | None) -> list[str]:
    """The pieces that a line must hold to match.  Only those in ASCII are used: for other letters, lower
    case is not the same everywhere."""
    terms = search_terms(text)
    pieces = {t[i : i + PIECE] for t in terms for i in range(len(t) - PIECE + 1)}
    return sorted(p for p in pieces if p.isascii())


def candidate_lines(spark: SparkSession, source_dir: str, text: str | None) -> DataFrame | None:
    """The shown columns of all lines in blocks where ``text`` may occur; None without an index, or
    if the terms are too short for one."""
    pieces = term_pieces(text)
    path = index_path(spark, source_dir)
    if not pieces or not path_exists(spark, path):
        return None
    held = spark.read.schema(PIECES_SCHEMA).parquet(f"{path}/pieces").filter(F.col("piece").isin(pieces))
    blocks = held.groupBy("block").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == len(pieces)).select("block")
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{path}/lines")
    # one number for each BLOCK_ROWS lines: small enough to send everywhere, whatever the table
    return lines.join(F.broadcast(blocks), "block", "left_semi").select(*SHOWN_COLUMNS)


def index_lines_for_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the search index; returns in how many blocks each three-letter piece occurs."""
    path = build_search_index(spark, source_dir)
    return spark.read.schema(PIECES_SCHEMA).parquet(f"{path}/pieces").groupBy("piece").agg(F.count(F.lit(1)).alias("blocks"))
