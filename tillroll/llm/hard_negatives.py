"""Hard negatives: rows of another label that score almost as high as a row of the anchor's own label.

Scores are integer inner products.  Most pairs are decided without one: every
vector is rotated and stored as a few one-bit codes, each the signs of what the
ones before left over, with the length by which the code aligns with it.  Bit
counts of the codes against the bits of a rounded anchor estimate the score, and
by the Cauchy-Schwarz inequality the true one differs from it by no more than
what rounding and codes left over.  Only rows whose interval can still matter
are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

CODES = 4  # one-bit codes of a vector; each leaves about 0.6 of the length before it
PLANES = 5  # bits of an anchor's rounded component
ROW_BLOCK, ANCHOR_BLOCK = 32_768, 4096  # rows and anchors compared in one task
TILE = 1 << 19  # pairs estimated at once
NONE, ALL = -(1 << 62), 1 << 62


def rotation(dimensions: int, seed: int = 17) -> np.ndarray:
    """A random rotation, the same for every task."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def _bits(signs: np.ndarray) -> np.ndarray:
    """Booleans (..., n) as 64-bit words (..., n / 64)."""
    packed = np.packbits(signs, axis=-1)
    gap = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, gap)])).view(np.uint64)


@dataclass(frozen=True)
class Coded:
    """Rotated vectors as one-bit codes: vector = sum of align * signs + a rest of length ``rest``."""

    bits: np.ndarray  # rows x codes x words
    align: np.ndarray  # rows x codes
    rest: np.ndarray
    length: np.ndarray  # of the coded part

    @staticmethod
    def of(rotated: np.ndarray) -> Coded:
        left, bits, align = rotated.copy(), [], []
        for _ in range(CODES):
            positive = left >= 0
            along = np.abs(left).mean(axis=1)
            left -= np.where(positive, along[:, None], -along[:, None])
            bits.append(_bits(positive))
            align.append(along)
        return Coded(
            np.stack(bits, axis=1), np.stack(align, axis=1), np.linalg.norm(left, axis=1), np.linalg.norm(rotated - left, axis=1)
        )

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of every rotated anchor with every row."""
        low = anchors.min(axis=1, keepdims=True)
        step = np.maximum((anchors.max(axis=1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-9)
        rounded = np.rint((anchors - low) / step).astype(np.int64)
        planes = [_bits((rounded >> p) & 1 == 1) for p in range(PLANES)]
        near = low + step * rounded
        estimate = np.zeros((len(anchors), len(self.rest)))
        for code in range(CODES):
            words = [self.bits[:, code, w] for w in range(self.bits.shape[2])]
            counts = np.zeros(estimate.shape, np.int32)
            for p, plane in enumerate(planes):
                for w, word in enumerate(words):
                    counts += np.bitwise_count(plane[:, w, None] & word).astype(np.int32) << p
            ones = sum(np.bitwise_count(word).astype(np.int64) for word in words)
            # sum over set bits minus sum over the others
            estimate += self.align[:, code] * (2 * (step * counts + low * ones) - near.sum(axis=1, keepdims=True))
        lengths = np.linalg.norm(anchors, axis=1)[:, None]
        radius = lengths * self.rest + np.linalg.norm(anchors - near, axis=1)[:, None] * self.length
        radius += 1e-9 * lengths * (self.rest + self.length) + 1e-6  # rounding of the arithmetic itself
        return estimate - radius, estimate + radius


    def part(self, chosen: np.ndarray) -> Coded:
        return Coded(self.bits[chosen], self.align[chosen], self.rest[chosen], self.length[chosen])


INDEX = "id long, label long, anchor boolean, vector array<int>, bits binary, align array<double>, rest double, length double"


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (id, label, anchor, vector) with the codes of their vectors."""
    for rows in batches:
        if len(rows):
            vectors = np.stack(rows["vector"]).astype(float)
            coded = Coded.of(vectors @ rotation(vectors.shape[1]))
            bits = [b.tobytes() for b in coded.bits]
            yield rows.assign(bits=bits, align=list(coded.align), rest=coded.rest, length=coded.length)


class Scores:
    """Exact scores of one anchor with some rows, worked out when first needed."""

    def __init__(self, anchor: np.ndarray, rows: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.anchor, self.rows, self.ids, self.low, self.high = anchor, rows, ids, low, high
        self.known, self.exact = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)

    def first(self, k: int, least: int = NONE, most: int = ALL) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest scores from ``least`` to ``most``, equal ones by id."""
        sure = self.low[(self.high <= most) & (self.low >= least)]
        limit = np.partition(sure, -k)[-k] if len(sure) >= k else least
        near = np.flatnonzero((self.high >= limit) & (self.low <= most))
        new = near[~self.known[near]]
        self.exact[new] = self.rows[new] @ self.anchor
        self.known[new] = True
        near = near[(self.exact[near] >= least) & (self.exact[near] <= most)]
        near = near[np.lexsort((self.ids[near], -self.exact[near]))[:k]]
        return self.ids[near], self.exact[near]


def scored(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool) -> Iterator[tuple[int, Scores]]:
    """Every anchor's place with its scores against the rows of its own label, or of all others."""
    if not len(anchors) or not len(rows):
        return
    rows = rows.sort_values(["label", "id"])
    vectors, asked = np.stack(rows["vector"]).astype(np.int64), np.stack(anchors["vector"]).astype(np.int64)
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), CODES, -1)
    coded = Coded(bits, np.stack(rows["align"]), rows["rest"].to_numpy(), rows["length"].to_numpy())
    turned = asked @ rotation(asked.shape[1])
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    for label, at in anchors.groupby("label").indices.items():
        chosen = np.flatnonzero((labels == label) == same_label)
        if not len(chosen):
            continue
        part, part_vectors, part_ids = coded.part(chosen), vectors[chosen], ids[chosen]
        height = max(1, TILE // len(chosen))
        for first in range(0, len(at), height):
            tile = at[first : first + height]
            for place, low, high in zip(tile, *part.intervals(turned[tile])):
                yield place, Scores(asked[place], part_vectors, part_ids, low, high)


def _compared(anchors: DataFrame, rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], list], columns: list[str]) -> DataFrame:
    """All anchors against all rows in blocks of bounded size; ``compare`` gives arrays with the named columns."""
    row_blocks, anchor_blocks = -(-rows.count() // ROW_BLOCK) or 1, -(-anchors.count() // ANCHOR_BLOCK) or 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(np.concatenate([np.empty((0, len(columns)), np.int64), *compare(left, right)]), columns=columns)

    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    keys = ["anchor_block", "row_block"]
    schema = ", ".join(f"{c} long" for c in columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(block, schema)


def _first(found: DataFrame, group: list[str], key: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    spark: SparkSession,
    table: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    key: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """The first hard negatives for each anchor and each of its best positives.

    ``vector`` holds whole numbers, ``label`` an integer, and ``anchors`` is a
    condition on the columns of ``table``.  A row's score is its inner product
    with the anchor; higher ones come first, ties by the smaller key.  Positives
    are the first other rows of the anchor's label, negatives the first rows of
    other labels whose score is between the two ``percent`` of the positive's.
    Columns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; an anchor without positives or negatives has no rows.

    Rows without label or vector, or with a null component, take no part; all
    vectors must have the same length.  Rows repeated under one key count once
    (the least of them, if they differ), and other columns are not looked at.
    """
    given = table.where(F.col(label).isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False)))
    given = given.select(
        F.col(key).cast("long").alias("id"),
        F.struct(
            F.col(label).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector).cast("array<int>").alias("vector")
        ).alias("row"),
    )
    given = given.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    index = stored(spark, given.mapInPandas(_encode, INDEX), "codes")
    rows = index.drop("anchor")
    # named anew, so that Spark can tell the two sides of a comparison apart
    asked = index.where("anchor").select(*[F.col(c).alias(c) for c in ("id", "label", "vector")])

    def near_positives(left: pd.DataFrame, right: pd.DataFrame) -> list[np.ndarray]:
        out = []
        for place, scores in scored(left, right, same_label=True):
            own = left["id"].iat[place]
            ids, found = scores.first(positives + 1)  # one more, since the anchor may be among them
            out.append(np.column_stack((np.full(len(ids), own), ids, found))[ids != own])
        return out

    near = _compared(asked, rows, near_positives, ["anchor_id", "positive_id", "positive_score"])
    near = stored(spark, _first(near, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"), "positives")
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores")
    )
    least, most = percent

    def near_negatives(left: pd.DataFrame, right: pd.DataFrame) -> list[np.ndarray]:
        out = []
        for place, scores in scored(left, right, same_label=False):
            for positive, score in zip(left["positives"].iat[place], left["scores"].iat[place]):
                ids, found = scores.first(negatives, -(-least * int(score) // 100), most * int(score) // 100)
                pair = np.array([left["id"].iat[place], positive, score])
                out.append(np.column_stack((np.tile(pair, (len(ids), 1)), ids, found)))
        return out

    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _compared(asked.join(wanted, "id"), rows, near_negatives, columns)
    return _first(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
