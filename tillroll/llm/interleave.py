"""Sharding by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked; the rank as
a share of the source's size says where in the whole a row belongs.  Ordered by
that share, any stretch of the table holds the sources in the mixture of the
whole, so cutting it into equal stretches gives shards of equal mixture whose
row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows ranked together in one window group, whatever the size of a source.
ROWS_PER_BUCKET = 20_000


def _ranked(rows: DataFrame, groups: list[str], bucket: Column, order: list[str], rank: str) -> DataFrame:
    """Number the rows of every group from 0 in the order of ``bucket``, then ``order``.

    Only a bucket's rows are sorted together; what comes before a bucket is
    known from the counts of the buckets, so a large group is spread over many tasks.
    """
    rows = rows.withColumn("_bucket", bucket)
    sizes = rows.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*groups, "_bucket")
    before = sizes.select(
        *[F.col(g).alias(f"_at_{g}") for g in groups],
        F.col("_bucket").alias("_at_bucket"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*groups)).alias("_size"),
    )
    same = F.col("_bucket") == F.col("_at_bucket")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_at_{g}"))
    numbered = rows.withColumn("_place", F.row_number().over(within.orderBy(*order)) - 1)
    return (
        numbered.join(before, same)
        .withColumn(rank, F.col("_before") + F.col("_place"))
        .drop("_bucket", "_place", "_before", "_at_bucket", *[f"_at_{g}" for g in groups])
    )


def interleave_shards(
    rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """``rows`` (narrow: keys and measures) with their ``shard`` and gapless ``slot`` in it.

    Null sources form a source of their own.  Rows alike in source and key are
    told apart by their other columns; entirely equal rows are interchangeable.
    An empty table gives an empty result.
    """
    total = rows.count()
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    others = [c for c in rows.columns if c not in (source, key)]
    named = rows.select(F.struct(*rows.columns).alias("row"), F.col(source).alias("stratum"))
    mixed = named.withColumn("shuffled", F.xxhash64(F.lit(seed), F.col(f"row.{key}"))).withColumn(
        "tie", F.struct(F.col(f"row.{key}"), *[F.col(f"row.{c}") for c in others])
    )
    ranked = _ranked(mixed, ["stratum"], F.pmod(F.shiftright("shuffled", 32), F.lit(buckets)), ["shuffled", "tie"], "rank")
    shared = ranked.withColumn("share", (F.col("rank") + 0.5) / F.col("_size")).drop("_size", "rank")
    placed = _ranked(
        shared.withColumn("all", F.lit(0)),
        ["all"],
        F.floor(F.col("share") * buckets),
        ["share", "stratum", "shuffled", "tie"],
        "position",
    )
    shard = F.floor(F.col("position") * shards / F.lit(max(total, 1)))
    return placed.select(
        "row.*",
        shard.cast("int").alias("shard"),
        (F.col("position") - F.ceil(shard * F.lit(total) / shards)).alias("slot"),
    )
