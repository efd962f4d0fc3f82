"""Which product tends to join which whole basket, from frequent product sets of any size.

Codes below the support are dropped before invoices are put together, since no frequent set
holds them: a basket then has at most as many codes as are frequent, however long its invoice.
Invoices are dealt into parts of bounded size. A set that is frequent overall is so in at least
one part, so the sets that parts find on their own hold all that are wanted; every part then
counts all of them, and the sums decide. Every product of a set gives one rule, whose basket is
the rest of the set; as that rest is frequent too, its own count comes from a join with the sets
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import basket_lines, frequent_codes
from tillroll.session import written

SUPPORT_PERCENT = 2
PART_INVOICES = 50_000  # invoices searched at once, about; fewer would find more sets that are frequent by chance

RULE_SCHEMA = "basket array<string>, next_code string, invoices bigint, confidence double, lift double"


def _holders(items: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The codes of some invoices, ascending, and for each code the invoices that hold it, one bit an invoice."""
    at, codes = pd.factorize(np.concatenate(items.to_numpy()), sort=True)
    held = np.zeros((len(codes), -(-len(items) // 64) * 64), bool)
    held[at, np.repeat(np.arange(len(items)), items.map(len))] = True
    return codes, np.packbits(held, axis=1).view(np.uint64)


def _sizes(held: np.ndarray) -> np.ndarray:
    return np.bitwise_count(held).sum(axis=-1, dtype=np.int64)


def _sets_within(codes: np.ndarray, held: np.ndarray, least: int, chosen: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """Every set that adds some of ``codes`` to ``chosen`` and is on ``least`` invoices; ``held``: those with chosen and the code."""
    enough = _sizes(held) >= least
    codes, held = codes[enough], held[enough]
    for i, code in enumerate(codes):
        yield (*chosen, code)
        yield from _sets_within(codes[i + 1 :], held[i + 1 :] & held[i], least, (*chosen, code))


def frequent_sets(baskets: DataFrame, total: int, percent: int = SUPPORT_PERCENT, part_invoices: int = PART_INVOICES) -> DataFrame:
    """Sets of codes (``codes``, ascending) that at least ``percent`` of all ``total`` invoices hold, with ``invoices``.

    ``baskets`` has one row per invoice and distinct code."""
    least = -(-total * percent // 100)
    kept = baskets.join(frequent_codes(baskets, least), "stock_code")
    items = written(kept.groupBy("invoice").agg(F.collect_list("stock_code").alias("items")), "baskets")
    invoices = items.count()
    parts = max(1, invoices // part_invoices)
    items = items.select(F.pmod(F.xxhash64("invoice"), F.lit(parts)).alias("part"), "items")

    def search(part: pd.DataFrame) -> pd.DataFrame:
        # the part's share of the bound: a set below it in every part is below the bound
        found = _sets_within(*_holders(part["items"]), -(-least * len(part) // invoices))
        return pd.DataFrame({"codes": [list(codes) for codes in found]})

    def count(part: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        if part.empty:
            return pd.DataFrame(columns=["codes", "invoices"])
        codes, held = _holders(part["items"])
        row = {code: i for i, code in enumerate(codes)}
        here = [wanted for wanted in sets["codes"] if all(code in row for code in wanted)]
        sizes = [_sizes(np.bitwise_and.reduce(held[[row[code] for code in wanted]])) for wanted in here]
        return pd.DataFrame({"codes": here, "invoices": sizes})

    sets = written(items.groupBy("part").applyInPandas(search, "codes array<string>").distinct(), "found-sets")
    everywhere = sets.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    counted = items.groupBy("part").cogroup(everywhere.groupBy("part")).applyInPandas(count, "codes array<string>, invoices long")
    return written(counted.groupBy("codes").agg(F.sum("invoices").alias("invoices")).where(F.col("invoices") >= least), "frequent-sets")


def basket_rules(lines: DataFrame, percent: int = SUPPORT_PERCENT) -> DataFrame:
    """One row per frequent set of two or more codes and code in it: ``next_code`` and the ``basket`` it joins.

    ``confidence`` is the share of the basket's invoices that hold the code too, ``lift`` that share
    over the code's share of all invoices."""
    baskets = written(basket_lines(lines), "basket-lines")
    total = baskets.select(F.count_distinct("invoice")).first()[0]
    if total == 0:
        return lines.sparkSession.createDataFrame([], RULE_SCHEMA)
    sets = frequent_sets(baskets, total, percent)
    rules = sets.filter(F.size("codes") > 1).select("codes", "invoices", F.explode("codes").alias("next_code"))
    rules = rules.withColumn("basket", F.array_remove("codes", F.col("next_code")))
    of_basket = sets.select(F.col("codes").alias("basket"), F.col("invoices").alias("_basket"))
    of_code = sets.filter(F.size("codes") == 1).select(F.col("codes")[0].alias("next_code"), F.col("invoices").alias("_code"))
    confidence = F.col("invoices") / F.col("_basket")
    return (
        rules.join(of_basket, "basket")
        .join(of_code, "next_code")
        .withColumns({"confidence": confidence, "lift": confidence / (F.col("_code") / F.lit(total))})
        .select("basket", "next_code", "invoices", "confidence", "lift")
    )
