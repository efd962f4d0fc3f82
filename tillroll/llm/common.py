"""Helpers shared by the corpus operators: folds, bounded samples and shared storage."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir

HASH_STEPS = 1 << 20


def fold_of(key: Column, folds: int) -> Column:
    """Stable fold number of a row: crc32 of the key written as text, modulo the number of folds."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)).cast("int")


def bounded_sample(rows: DataFrame, group: str, key: str, rows_per_group: int) -> DataFrame:
    """About ``rows_per_group`` rows of every non-null ``group`` value, chosen by a hash of ``key``.

    Groups are classes or languages, so their list is short.  The choice depends
    on the keys alone and is the same in every run.
    """
    sizes = [r for r in rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()]
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(HASH_STEPS))
    keep = F.lit(False)
    for value, size in sizes:
        keep = keep | ((F.col(group) == F.lit(value)) & (draw < int(HASH_STEPS * min(1.0, rows_per_group / size))))
    return rows.where(keep)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int, most_bytes: int | None = None
) -> pd.DataFrame:
    """About ``rows_per_class`` texts of every class on the driver, columns ``text`` and ``label``.

    The labels are sampled first, so that the join broadcasts a bounded table.
    With ``most_bytes``, classes share that many bytes and take fewer texts if
    those are long, but at least one; the choice doesn't depend on a text's length.
    """
    chosen = bounded_sample(labels.select("doc_id", F.col(label).alias("label")), "label", "doc_id", rows_per_class)
    if most_bytes is not None:
        size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
        found = documents.select("doc_id", size).join(F.broadcast(chosen), "doc_id")
        sizes = found.orderBy(F.xxhash64(F.lit("bytes"), "doc_id"), "doc_id").toPandas()
        if sizes["size"].sum() > most_bytes:
            before = sizes.groupby("label")["size"].cumsum() - sizes["size"]
            fits = before + sizes["size"] <= most_bytes / sizes["label"].nunique()
            ended = (~fits).groupby(sizes["label"]).cummax()
            chosen = chosen.where(F.col("doc_id").isin(sizes["doc_id"][~ended | (before == 0)].tolist()))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "label").toPandas()


def stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back: later steps survive lost executors."""
    path = f"{shared_dir(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def sent_if_few(rows: DataFrame, most: int) -> DataFrame:
    """Stored ``rows``, sent to every task of a join if there are at most ``most``: the other side isn't shuffled then.

    Spark decides by itself only after it has shuffled both sides, or by a size far below this one.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
