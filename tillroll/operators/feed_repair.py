"""Mending rejected feed deliveries where the feed or the field itself leaves no doubt what was meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import invoice_date, invoice_year
from tillroll.functions.feed_rules import parsed_columns, rule_checks
from tillroll.functions.money import line_revenue
from tillroll.operators.feed import FEED_PREPARED_COLUMNS, accepted_deliveries, earliest_delivery, new_events, with_reason

REPAIRED = ["invoice_time", "price", "stock_code"]  # in alphabetical order


def _only(values: str, name: str) -> list[Column]:
    return [F.min(values).alias(name), (F.min(values) == F.max(values)).alias("_alone")]


def mended_price(price: Column) -> Column:
    """The price without a leading euro sign and with a dot for a decimal comma before one or two last digits."""
    return F.regexp_replace(F.regexp_replace(F.trim(price), "^€", ""), r",([0-9]{1,2})\z", ".$1")


def repaired_deliveries(feed: DataFrame) -> DataFrame:
    """Rejected deliveries with mended fields: ``repaired`` names them, ``reason`` is null where that made one acceptable.

    A wrong invoice time becomes the only one that accepted deliveries of the same
    invoice have, a missing product code the only one that accepted deliveries of
    the same description sell for money."""
    known = accepted_deliveries(feed)
    times = known.groupBy("invoice").agg(*_only("invoice_ts", "_time")).where("_alone").drop("_alone")
    codes = known.where((F.col("price") > 0) & F.col("description").isNotNull()).groupBy("description")
    codes = codes.agg(*_only("stock_code", "_code")).where("_alone").drop("_alone")
    rejected = with_reason(feed).where(F.col("reason").isNotNull()).drop("reason")
    rejected = rejected.join(times, "invoice", "left").join(codes, "description", "left")
    valid = rule_checks(F.col("_ts"))
    mended = {
        "invoice_time": ~valid["invoice_time"] & F.col("_time").isNotNull(),
        "price": ~valid["price"] & (mended_price(F.col("price")) != F.col("price")),
        "stock_code": ~valid["stock_code"] & F.col("_code").isNotNull(),
    }
    rejected = rejected.withColumn("repaired", F.concat_ws(",", *[F.when(mended[c], c) for c in REPAIRED]))
    rejected = rejected.withColumns(
        {
            "_ts": F.when(mended["invoice_time"], F.col("_time")).otherwise(F.col("_ts")),
            "price": F.when(mended["price"], mended_price(F.col("price"))).otherwise(F.col("price")),
            "stock_code": F.when(mended["stock_code"], F.col("_code")).otherwise(F.col("stock_code")),
        }
    )
    broken = F.coalesce(*[F.when(~ok, rule) for rule, ok in rule_checks(F.col("_ts")).items()])
    return rejected.withColumn("reason", broken).drop("_time", "_code")


def recovered_events(feed: DataFrame, repaired: DataFrame) -> DataFrame:
    """Events without an accepted delivery, as prepared lines of their earliest delivery that mending made acceptable."""
    usable = repaired.where(F.col("reason").isNull()).withColumns(parsed_columns(F.col("_ts")))
    usable = usable.withColumns(
        {
            "revenue": line_revenue("quantity", "price"),
            "invoice_date": invoice_date("invoice_ts"),
            "invoice_year": invoice_year("invoice_ts"),
        }
    )
    lines = usable.select(*FEED_PREPARED_COLUMNS, "repaired")
    return earliest_delivery(new_events(lines, accepted_deliveries(feed)))
