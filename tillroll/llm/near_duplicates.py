"""Near-duplicate texts by consistent weighted sampling over TF-IDF shingles.

A text is a weighted set: its five-word shingles, each weighing its count times
its inverse document frequency.  Improved consistent weighted sampling draws
samples of that set such that two texts agree in a sample with the probability
of their weighted Jaccard similarity.  Texts agreeing in a whole band of samples
meet in a bucket and are compared exactly.  Linked texts form classes.

Equal texts are one node throughout, so copies cost nothing beyond their count,
and a bucket compares its texts with one leader at a time instead of all with all.
What leaders don't connect is compared by rare shingles that similar texts must share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import sent_if_few, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 4  # finds 99.8 % of the pairs of similarity 0.8, more above
LEADER_ROUNDS = 2  # times a bucket is led by one text before the rest is compared across groups
FEATURES = 1 << 18  # shingles are hashed to this many document-frequency counters
SLICE = 4096  # shingles sampled at once
BROADCAST_NODES = 2_000_000  # ids of texts, buckets or shingles, about 100 MB as a hash table

# Odd multipliers that spread bits over a 64-bit word.
PRIME = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
POWERS = np.cumprod(np.full(1 << 16, PRIME, np.uint64), dtype=np.uint64)
# Bytes inside words: ASCII letters and digits, and all bytes of other letters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the whole text, sorted, with their counts.

    A text of fewer than five words has one shingle of all of them, a text without words none.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    inside = WORD_BYTES[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # hash of a word: the sum of its bytes times the power that belongs to their place
    first = np.zeros(len(data), np.int64)
    first[starts] = starts
    place = (np.arange(len(data)) - np.maximum.accumulate(first)) & (len(POWERS) - 1)
    words = np.add.reduceat(np.where(inside, (data + np.uint64(1)) * POWERS[place], np.uint64(0)), starts)
    words ^= words >> np.uint64(29)
    width = min(SHINGLE_WORDS, len(words))
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        joined = (joined + words[k : k + len(joined)]) * MIX
        joined ^= joined >> np.uint64(31)
    return np.unique(joined, return_counts=True)


@dataclass(frozen=True)
class ShingleWeights:
    """Rarity of a shingle's feature (1 if every text has it, up to 2) times 1 + ln of its count in the text."""

    rarity: np.ndarray

    def of(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.rarity[(found >> np.uint64(46)).astype(np.int64)] * (1 + np.log(counts.astype(np.float32)))


def fit_weights(texts: DataFrame, text: str = "text") -> ShingleWeights:
    """Count, over all texts, in how many each feature occurs; the driver gets one number per feature."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FEATURES + 1, np.int64)  # the last one counts texts
        for batch in batches:
            for t in batch["text"].dropna():
                np.add.at(seen, (shingles(t)[0] >> np.uint64(46)).astype(np.int64), 1)
                seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": at, "n": seen[at]})

    counted = (
        texts.select(F.col(text).alias("text")).mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    ).toPandas()
    seen = np.zeros(FEATURES + 1)
    seen[counted["feature"]] = counted["n"]
    total = seen[-1]
    rarity = 1 + np.log((1 + total) / (1 + np.minimum(seen[:-1], total))) / np.log(2 + total)
    return ShingleWeights(rarity.astype(np.float32))


class WeightedSampler:
    """Improved consistent weighted sampling: per sample, the shingle of least ln a and its level t.

    With r and c from Gamma(2, 1) and b uniform, all fixed by shingle and sample:
    t = floor(ln w / r + b), ln y = r (t - b), ln a = ln c - ln y - r.
    """

    def __init__(self, samples: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.odd = draw.integers(1 << 62, size=samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.r = draw.gamma(2, 1, 4096).astype(np.float32)
        self.b = draw.random(4096).astype(np.float32)
        self.ln_c = np.log(draw.gamma(2, 1, 1 << 16)).astype(np.float32)

    def draw(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit value per sample, equal for two sets if shingle and level are."""
        least = np.full(len(self.odd), np.inf, np.float32)
        chosen = np.zeros(len(self.odd), np.uint64)
        columns = np.arange(len(self.odd))
        for at in range(0, len(found), SLICE):
            part, log_w = found[at : at + SLICE], np.log(weights[at : at + SLICE])[:, None]
            mixed = part[:, None] * self.odd
            r = self.r[mixed >> np.uint64(52)]
            b = self.b[(mixed >> np.uint64(40)) & np.uint64(4095)]
            t = np.floor(log_w / r + b)
            ln_a = self.ln_c[(mixed >> np.uint64(24)) & np.uint64(65535)] - r * (t - b) - r
            best = ln_a.argmin(axis=0)
            lower = ln_a[best, columns] < least
            value = (part[best] ^ (t[best, columns].astype(np.int64).astype(np.uint64) * PRIME)) * MIX
            chosen[lower] = value[lower]
            least[lower] = ln_a[best, columns][lower]
        return chosen


def bands_of(weights: ShingleWeights):
    """Column function text -> one bucket number per band; none for a text without words."""
    sampler = WeightedSampler(BANDS * BAND_ROWS)

    @F.pandas_udf("array<bigint>")
    def bands(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> np.ndarray | None:
            found, counts = shingles(text or "")
            if not len(found):
                return None
            drawn = sampler.draw(found, weights.of(found, counts)).reshape(BANDS, BAND_ROWS)
            key = np.arange(BANDS, dtype=np.uint64)
            for row in drawn.T:
                key = (key ^ row) * PRIME
                key ^= key >> np.uint64(32)
            return key.astype(np.int64)

        return pd.Series([one(t) for t in texts])

    return bands


def similarity_under(weights: ShingleWeights):
    """Column function (text, text) -> weighted Jaccard similarity of their shingles."""

    def similarity(a: str, b: str) -> float:
        (x, n), (y, m) = shingles(a), shingles(b)
        _, at, to = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        u, v = weights.of(x, n), weights.of(y, m)
        common = float(np.minimum(u[at], v[to]).sum())
        total = float(u.sum() + v.sum()) - common
        return common / total if total else 0.0

    @F.pandas_udf("double")
    def similarities(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(a, b) for a, b in zip(left, right)], dtype=float)

    return similarities


def _compared(spark: SparkSession, pairs: DataFrame, texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """Pairs (node, leader) with the exact similarity of their texts.

    Texts are by far the widest column.  While the pairs are few enough to send to
    every task, texts are picked where they are read, and only those of a pair are
    shuffled, once, to meet at their leader.
    """
    pairs = stored(spark, pairs, "pairs")
    leaders = pairs.select("leader").distinct()
    if pairs.count() <= BROADCAST_NODES // 2:  # a pair holds two ids
        pairs, leaders = F.broadcast(pairs), F.broadcast(leaders)
    left = texts.select("node", F.col("text").alias("left")).join(pairs, "node")
    right = texts.select(F.col("node").alias("leader"), F.col("text").alias("right")).join(leaders, "leader")
    return left.join(right, "leader").select("node", "leader", similarity_under(weights)("left", "right").alias("similarity"))


def rare_shingles(weights: ShingleWeights, order: ShingleWeights, similarity: float):
    """Column function text -> its rarest shingles, which two similar texts can't lack in common.

    Shingles go by rarity under ``order``.  Similar texts share at least
    ``similarity`` of either one's weight, so not all they share can come after the
    first 1 - ``similarity`` of it.  For the lighter of the two even a shorter
    beginning must hold a shared one; those are ``short``.  ``left`` is the weight
    from a shingle on: what two texts share if it is the first they have in common.
    """
    both = 2 * similarity / (1 + similarity)  # share of the lighter text's weight that is common, at least

    @F.pandas_udf("struct<total:double,rare:array<struct<shingle:bigint,left:double,short:boolean>>>")
    def rarest(texts: pd.Series) -> pd.DataFrame:
        totals, rows = [], []
        for text in texts:
            found, counts = shingles(text)
            weight = weights.of(found, counts).astype(float)
            rank = np.lexsort((found, -order.of(found, np.ones_like(counts))))
            found, weight = found[rank], weight[rank]
            total = float(weight.sum())
            left = total - np.cumsum(weight) + weight
            kept = left >= similarity * total * (1 - 1e-6)
            short = left >= both * total * (1 - 1e-6)
            totals.append(total)
            columns = (found[kept].astype(np.int64).tolist(), left[kept].tolist(), short[kept].tolist())
            rows.append([dict(zip(("shingle", "left", "short"), r)) for r in zip(*columns)])
        return pd.DataFrame({"total": totals, "rare": rows})

    return rarest


def _across_groups(spark: SparkSession, open_: DataFrame, texts: DataFrame, weights: ShingleWeights, similarity: float) -> DataFrame:
    """Pairs of texts from different groups that may be similar; ``open_``: node and root of every text in question.

    Exact whatever the size of a crowd: texts that share much, but too little, have
    no rare shingle in common and are never paired.
    """
    crowd = texts.join(sent_if_few(stored(spark, open_, "open"), BROADCAST_NODES), "node")
    order = fit_weights(crowd)
    rare = crowd.select("node", "root", rare_shingles(weights, order, similarity)("text").alias("found"))
    rare = stored(spark, rare.select("node", "root", "found.total", F.explode("found.rare").alias("at")).select("node", "root", "total", "at.*"), "rare")
    mixed = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("short").alias("short"))
    mixed = stored(spark, mixed.where("low <> high AND short").select("shingle"), "shingles")
    rare = rare.join(sent_if_few(mixed, BROADCAST_NODES), "shingle")
    light = rare.where("short").select("shingle", *[F.col(c).alias(f"light_{c}") for c in ("node", "root", "total", "left")])
    heavier = (F.col("light_total") < F.col("total")) | ((F.col("light_total") == F.col("total")) & (F.col("light_node") < F.col("node")))
    common = similarity / (1 + similarity) * (1 - 1e-6) * (F.col("light_total") + F.col("total"))
    near = (F.col("light_root") != F.col("root")) & heavier & (F.least("light_left", "left") >= common)
    same = light["shingle"] == rare["shingle"]
    return rare.join(light, same & near).select(F.least("node", "light_node").alias("node"), F.greatest("node", "light_node").alias("leader"))


def link_nodes(spark: SparkSession, members: DataFrame, texts: DataFrame, weights: ShingleWeights, similarity: float) -> DataFrame:
    """Links (node, leader) that connect all similar texts sharing a bucket; rows of ``members``: bucket, node.

    A bucket is led by its most central text, the one that meets the most others
    over all its buckets: in a group of near copies that is the original or close
    to it.  Comparing the others with it joins such a group at the cost of one
    comparison each.  Where a bucket still holds texts that nothing connects, the
    next central one leads it, and what is left open then is compared across the
    groups, never within one.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    meets = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("meets"))
    grouped = stored(spark, members.join(meets, "node").withColumn("root", F.col("node")), "grouped")
    links = compared = None
    for turn in range(LEADER_ROUNDS + 1):
        mixed = grouped.groupBy("bucket").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.struct("meets", "node", "root")).alias("lead")
        )
        mixed = mixed.where("low <> high").select("bucket", "lead")
        open_ = grouped.join(mixed, "bucket")
        if turn < LEADER_ROUNDS:
            pairs = open_.where(F.col("root") != F.col("lead.root")).select(
                F.least("node", "lead.node").alias("node"), F.greatest("node", "lead.node").alias("leader")
            )
        else:
            pairs = _across_groups(spark, open_.select("node", "root").distinct(), texts, weights, similarity)
        pairs = pairs.distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["node", "leader"], "left_anti")
        new = stored(spark, _compared(spark, pairs, texts, weights), "compared")
        close = new.where(F.col("similarity") >= similarity).select("node", "leader")
        links = close if links is None else links.unionByName(close)
        compared = new if compared is None else compared.unionByName(new)
        if turn < LEADER_ROUNDS:
            roots = connected(spark, links)
            # who has led steps back
            led = mixed.select("bucket", F.col("lead.node").alias("node"), F.lit(True).alias("led"))
            grouped = grouped.drop("root").join(roots, "node", "left").join(led, ["bucket", "node"], "left")
            grouped = stored(
                spark,
                grouped.select(
                    "bucket", "node", F.when(F.col("led"), 0).otherwise(F.col("meets")).alias("meets"), F.coalesce("root", "node").alias("root")
                ),
                "grouped",
            )
    return links


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The least node that each linked node is connected with: columns node, root.

    Every round a node takes the least root among its neighbours' and then that
    root's own root, so paths shrink by half and more.
    """
    both = links.unionByName(links.select(F.col("leader").alias("node"), F.col("node").alias("leader"))).distinct()
    both = stored(spark, both, "links")
    roots = stored(spark, both.groupBy("node").agg(F.least("node", F.min("leader")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("node").alias("leader"), "root"), "leader").select("node", "root")
        lower = roots.unionByName(near).groupBy("node").agg(F.min("root").alias("via"))
        further = roots.select(F.col("node").alias("via"), F.col("root").alias("root"))
        shorter = stored(spark, lower.join(further, "via").select("node", "root"), "roots")
        changed = shorter.join(roots.withColumnRenamed("root", "before"), "node").where("root <> before")
        if changed.isEmpty():
            return shorter
        roots = shorter


def duplicate_classes(
    spark: SparkSession, documents: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY
) -> DataFrame:
    """The class of every document: columns ``key``, ``class_id`` and ``n_links``.

    ``class_id`` is the least key of the documents connected by links of at
    least ``similarity``; ``n_links`` counts a text's own links to other texts.
    Equal texts always share a class.  A null text is alone in its class, and
    texts without words match their equals only.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    node = F.unhex(F.md5(F.col("text").cast("binary")))
    weights = fit_weights(rows)
    nodes = stored(
        spark,
        rows.where(F.col("text").isNotNull())
        .select("key", node.alias("node"), bands_of(weights)("text").alias("bands"))
        .groupBy("node")
        .agg(F.min("key").alias("key"), F.first("bands").alias("bands")),
        "nodes",
    )
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stored(spark, members.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    members = stored(spark, members.join(sent_if_few(shared, BROADCAST_NODES), "bucket"), "members")
    holders = stored(spark, nodes.join(members.select("node").distinct(), "node").select("key", "node"), "holders")
    texts = rows.withColumn("node", node).join(sent_if_few(holders, BROADCAST_NODES), ["key", "node"])
    texts = stored(spark, texts.select("node", "text"), "texts")
    if not texts.groupBy("node").count().where("count > 1").isEmpty():  # rows repeated with key and text
        texts = stored(spark, texts.dropDuplicates(["node"]), "texts")
    links = stored(spark, link_nodes(spark, members, texts, weights, similarity), "links")
    roots = connected(spark, links)
    degrees = links.select(F.explode(F.array("node", "leader")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    classes = nodes.select("node", "key").join(roots, "node", "left").join(degrees, "node", "left")
    classes = classes.withColumn("root", F.coalesce("root", "node"))
    least = classes.groupBy("root").agg(F.min("key").alias("class_id"))
    named = classes.join(least, "root").select("node", "class_id", F.coalesce("links", F.lit(0)).alias("n_links"))
    return (
        rows.select("key", node.alias("node"))
        .join(named, "node", "left")
        .select("key", F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def one_of_each(spark: SparkSession, documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of every group of near copies, columns unchanged: the one whose key names the group.

    Of rows repeated with the same key and text one stays.  Documents are picked
    where they are read, by the keys that stay or those that go, whichever are fewer.
    """
    classes = duplicate_classes(spark, documents, text, key)
    names = F.col("key").eqNullSafe(F.col("class_id"))
    keys = stored(spark, classes.groupBy("key").agg(F.count(F.when(names, 1)).alias("rows")), "kept")

    def chosen(wanted: Column) -> DataFrame:
        stay, go = keys.where(wanted), keys.where(~wanted)
        fewer, how = (stay, "left_semi") if stay.count() <= go.count() else (go, "left_anti")
        fewer = sent_if_few(fewer, BROADCAST_NODES)
        return documents.join(fewer, documents[key].eqNullSafe(fewer["key"]), how)

    once, repeated = F.col("rows") == 1, F.col("rows") > 1
    if keys.where(repeated).isEmpty():
        return chosen(once)
    return chosen(once).unionByName(chosen(repeated).dropDuplicates([key, text]))
