"""Approximate answers that stay cheap over the whole history.

* distinct customers per group: HyperLogLog++ (``approx_count_distinct``);
* revenue quantiles per country: Spark's mergeable quantile sketch
  (``percentile_approx``), returning values that occur in the data;
* best sellers by units: Misra-Gries summaries, one per partition, merged;
* a per-line Bernoulli sample.

All of them are single scans with partial aggregation: the shuffle carries
one sketch or summary per group and partition, never the lines.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import month_key


def approx_distinct_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per (month, country); groups are exact."""
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy(month_key("invoice_ts").alias("month"), "country")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_revenue_quantiles(
    lines: DataFrame, probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Exact line count and approximate revenue quantiles per country.

    The rank error of each value is at most ``lines / accuracy``."""
    kept = lines.filter(F.col("revenue").isNotNull() & F.col("country").isNotNull())
    q = F.percentile_approx("revenue", list(probabilities), accuracy)
    agg = kept.groupBy("country").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    names = [f"q{round(p * 100)}" for p in probabilities]
    return agg.select("country", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("partition_total", T.LongType()),
    ]
)


def _misra_gries(counters: int):
    """Per-partition weighted Misra-Gries summary: the ``counters`` largest codes, each
    lowered by the (counters+1)-th largest weight. Underestimates by at most
    partition_total / (counters + 1). Also emits the partition's total weight.
    Arrow batches are summed per code as they arrive, so memory follows the number
    of distinct codes in the partition, not its rows."""

    def summarise(batches):
        partials, total = [], 0
        for b in batches:
            if not b.num_rows:
                continue
            t = pa.Table.from_batches([b])
            total += int(pc.sum(t.column("units")).as_py() or 0)
            partials.append(t.group_by("stock_code").aggregate([("units", "sum")]).rename_columns(["stock_code", "units"]))
            if len(partials) >= 64:
                partials = [pa.concat_tables(partials).group_by("stock_code").aggregate([("units", "sum")])
                            .rename_columns(["stock_code", "units"])]
        if not partials:
            return
        sums = pa.concat_tables(partials).group_by("stock_code").aggregate([("units", "sum")])
        codes = sums.column("stock_code").to_pylist()
        units = sums.column("units_sum").to_pylist()
        order = sorted(range(len(codes)), key=lambda i: -units[i])
        cut = units[order[counters]] if len(order) > counters else 0
        keep = [i for i in order[:counters] if units[i] - cut > 0]
        yield pa.RecordBatch.from_pydict(
            {
                "stock_code": [codes[i] for i in keep] + [None],
                "units": [units[i] - cut for i in keep] + [0],
                "partition_total": [0] * len(keep) + [total],
            },
            schema=pa.schema([("stock_code", pa.string()), ("units", pa.int64()), ("partition_total", pa.int64())]),
        )

    return summarise


def approx_top_products_by_units(lines: DataFrame, share: float = 0.005, counters: int = 2000) -> DataFrame:
    """Stock codes whose estimated net units (positive-quantity lines) reach ``share`` of
    the total, with the estimate.

    Each partition is reduced to a Misra-Gries summary of ``counters`` codes; the
    summaries are summed per code (the merge of Misra-Gries summaries), so the
    estimate of any code is below its true units by at most total / (counters + 1)."""
    positive = lines.filter((F.col("quantity") > 0) & F.col("stock_code").isNotNull()).select(
        "stock_code", F.col("quantity").cast("long").alias("units")
    )
    summaries = positive.mapInArrow(_misra_gries(counters), SUMMARY_SCHEMA)
    merged = summaries.groupBy("stock_code").agg(
        F.sum("units").alias("units"), F.sum("partition_total").alias("_total")
    )
    # One row per code of the summaries, so the window over all of them is small and the lines are read once.
    known = merged.withColumn("_all", F.sum("_total").over(Window.partitionBy()))
    return known.filter(F.col("stock_code").isNotNull() & (F.col("units") >= F.lit(share) * F.col("_all"))).select(
        "stock_code", F.col("units").cast("bigint").alias("units")
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each line with probability ``fraction`` (every country gets its proportional share).

    ``lines`` is a table read from files.  A hash of the seed and the line's place in them
    decides, so every line has a draw of its own, equal lines too, and the same seed and
    files give the same rows however the files are split over tasks."""
    steps = 1 << 30
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return lines.where(F.pmod(place, F.lit(steps)) < int(fraction * steps)).select(*lines.columns)
