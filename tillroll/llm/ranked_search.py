"""Ranked search for many items at once: the documents that share most rare terms with each.

A document's score for an item sums, over the item's terms, a weight for the
term's rarity times a share that grows with its count and falls with the
document's length.  Documents are indexed in segments of bounded size.  There
the posting list of a term is cut into blocks of similar documents, and a block
keeps the greatest share of every term in any of its documents.  An item's sum
over those is more than any document of the block can reach, so a block is read
only if that could still bring a document among the item's best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

ITEMS = 500  # items answered in one pass over the documents
CELLS = 1 << 24  # documents times terms of a segment
BLOCK = 16  # documents per block, as long as they resemble each other equally
DIRECTIONS = 16  # random directions in which documents are compared
SHARE = 1_000_000  # a term's share in a document stays below this
# Bytes inside terms as they are, A-Z in lower case, all others as spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


@dataclass
class Item:
    terms: np.ndarray  # places in the vocabulary
    weights: np.ndarray
    ids: np.ndarray  # best documents so far
    scores: np.ndarray

    def least(self, k: int) -> int:
        """Score that a document needs to come among the best ``k``."""
        return max(1, int(self.scores[-1])) if len(self.scores) == k else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        above = scores > 0
        ids, scores = np.concatenate((self.ids, ids[above])), np.concatenate((self.scores, scores[above]))
        best = np.lexsort((ids, -scores))[:k]
        self.ids, self.scores = ids[best], scores[best]


def similar_blocks(places: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a posting list in blocks: their order and the start of each block.

    Evenly spaced documents of the list lead the blocks, and each document joins the leader it resembles most.
    """
    leaders = places[::BLOCK]
    nearest = (directions[places] @ directions[leaders].T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return places[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))


def search_segment(ids: np.ndarray, shares: np.ndarray, items: list[Item], k: int) -> int:
    """Offer each item the documents of a segment that may be among its best; returns how many were scored.

    ``shares`` has a row for each document and a column for each term.  An
    item's most common terms need no posting list: documents holding only those
    can't reach the least score that counts.
    """
    directions = shares @ np.random.default_rng(7).normal(size=(shares.shape[1], DIRECTIONS)).astype(np.float32)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)
    greatest = shares.max(axis=0).astype(np.int64)
    readers: dict[int, list[int]] = {}
    for number, item in enumerate(items):
        reach = greatest[item.terms] * item.weights
        order = np.argsort(reach, kind="stable")
        for term in item.terms[order[np.cumsum(reach[order]) >= item.least(k)]]:
            readers.setdefault(int(term), []).append(number)
    open_ = np.zeros((len(items), len(ids)), bool)
    for term, numbers in readers.items():
        places, starts = similar_blocks(np.flatnonzero(shares[:, term]), directions)
        if not len(places):
            continue
        asked = np.unique(np.concatenate([items[n].terms for n in numbers]))
        summaries = np.maximum.reduceat(shares[np.ix_(places, asked)], starts, axis=0)
        block = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(places)))
        for number in numbers:
            item = items[number]
            bounds = summaries[:, np.searchsorted(asked, item.terms)].astype(np.int64) @ item.weights
            open_[number, places[(bounds >= item.least(k))[block]]] = True
    for item, chosen in zip(items, open_):
        rows = np.flatnonzero(chosen)
        item.offer(ids[rows], shares[np.ix_(rows, item.terms)].astype(np.int64) @ item.weights, k)
    return int(open_.sum())


def _counted(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Rows (id, text) with terms as (id, length, terms, counts), the last two for terms of the vocabulary only."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                terms = terms_of(text)
                known = Counter(t for t in map(vocabulary.get, terms) if t is not None)
                if terms:
                    out.append((key, len(terms), list(known), list(known.values())))
            yield pd.DataFrame(out, columns=["id", "length", "terms", "counts"])

    return documents.mapInPandas(count, "id long, length long, terms array<int>, counts array<long>")


def _answered(spark: SparkSession, documents: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """The best documents of some items in each part of ``documents``: columns item, id and score."""
    texts = [sorted(set(terms_of(t))) for t in items["text"]]
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*texts)))}
    counted = stored(spark, _counted(documents, vocabulary), "terms")
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("length"), F.lit(1)).alias("terms")).first()
    n, length = int(total["documents"]), int(total["terms"])
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(h) + 1))) for h in holders], np.int64)
    places = [np.array([vocabulary[t] for t in terms], np.int64) for terms in texts]
    height = max(1, CELLS // max(1, len(vocabulary)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = [Item(p, weights[p], np.empty(0, np.int64), np.empty(0, np.int64)) for p in places]

        def segment(rows: pd.DataFrame) -> None:
            m = 50 + 50 * rows["length"].to_numpy() * n // length
            row = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
            count = np.concatenate([*rows["counts"], np.empty(0, np.int64)]).astype(np.int64)
            shares = np.zeros((len(rows), len(vocabulary)), np.float32)  # whole numbers below 2^24
            shares[row, np.concatenate([*rows["terms"], np.empty(0, np.int64)]).astype(np.int64)] = (
                1000 * SHARE * count // (1000 * count + 20 * m[row])
            )
            search_segment(rows["id"].to_numpy(), shares, asked, k)

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            for at in range(0, len(batch), height):
                waiting.append(batch.iloc[at : at + height])
                if sum(map(len, waiting)) >= height:
                    rows = pd.concat(waiting)
                    segment(rows.iloc[:height])
                    waiting = [rows.iloc[height:]]
        if sum(map(len, waiting)):
            segment(pd.concat(waiting))
        for number, item in enumerate(asked):
            if len(item.ids):
                yield pd.DataFrame({"number": number, "id": item.ids, "score": item.scores})

    found = counted.where(F.size("terms") > 0).mapInPandas(search, "number int, id long, score long")
    names = spark.createDataFrame(list(enumerate(items["item"])), f"number int, item {items.attrs['type']}")
    return found.join(F.broadcast(names), "number").select("item", "id", "score")


def best_documents(
    spark: SparkSession,
    documents: DataFrame,
    items: DataFrame,
    k: int = 50,
    text: str = "text",
    key: str = "doc_id",
    item: str = "item_id",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: item, rank (from 1), key and score.

    Terms are runs of letters and digits, A-Z in lower case; a null text has
    none.  Equal scores go by the smaller key.  Whole texts are searched, and
    no document that belongs to the result is missed.  Documents and items
    without a key take no part; documents repeated under one key are ranked
    each, items repeated under one key count once (the least text, if they
    differ).  Other columns are not looked at.
    """
    given = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("item")).agg(F.min("text").alias("text"))
    groups = max(1, math.ceil(asked.count() / ITEMS))
    answers = []
    for group in range(groups):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).orderBy("item").toPandas()
        some.attrs["type"] = items.schema[item].dataType.simpleString()
        answers.append(_answered(spark, given, some, k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    found = reduce(DataFrame.unionByName, answers).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")
