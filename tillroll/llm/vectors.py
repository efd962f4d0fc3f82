"""Approximate nearest neighbours by cosine with balanced posting lists.

A bounded sample of the vectors is halved again and again at the median until
the parts are small; their means are the centroids of the posting lists, which
so stay balanced.  A graph over the centroids finds the lists near a vector.  A
vector between lists is kept in several of them, and a query reads all lists
whose centroid is not much farther than the nearest one.  How much is measured
on every table: some queries are compared with all rows, and the lists that hold
their neighbours tell how far the others have to read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import HASH_STEPS, stored

SAMPLE_ROWS = 60_000  # vectors on which the centroids are fitted
LIST_ROWS = 200  # vectors of the table per posting list, as long as the sample gives every list SAMPLE_PER_LIST
SAMPLE_PER_LIST = 4
TILE = 1 << 21  # distances held at once
NEIGHBOURS = 24  # edges of a centroid in the graph
COPIES, COPY_RATIO = 4, 1.04  # lists a vector is kept in: those at most so much farther than the nearest
LIST_RATIO = 1.09  # the same for the lists a query reads, at least
RECALL = 0.95  # share of true neighbours in the lists that queries read
CHECKED = 256  # queries compared with all rows to measure it
NO_DISTANCE = 1e-6  # shorter distances are rounding errors
PLACED_ROWS = 1 << 16  # rows handed on at once
BLOCK_ROWS = 4096  # rows of a list compared in one task; longer lists are split
QUERY_ROWS = 1024  # the same for its queries


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with their nearest neighbours and the entry points of a search."""

    centroids: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @staticmethod
    def over(sample: np.ndarray, lists: int) -> CentroidGraph:
        parts = [sample]
        while len(parts) < lists and max(map(len, parts)) > 1:
            halves = []
            for part in parts:
                if len(part) < 2:
                    halves.append(part)
                    continue
                a, b = part[0], part[np.argmin(part @ part[0])]
                for _ in range(4):
                    side = part @ (a - b) > 0
                    if side.all() or not side.any():
                        break
                    a, b = part[side].mean(axis=0), part[~side].mean(axis=0)
                order = np.argsort(part @ (a - b), kind="stable")
                halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
            parts = halves
        centroids = np.array([p.mean(axis=0) for p in parts])
        squares, height = (centroids**2).sum(axis=1), max(1, TILE // len(centroids))
        near = [
            np.argsort(squares - 2 * centroids[at : at + height] @ centroids.T, axis=1, kind="stable")[:, : NEIGHBOURS + 1]
            for at in range(0, len(centroids), height)
        ]
        step = max(1, len(centroids) // 16)
        return CentroidGraph(centroids, np.concatenate(near), np.arange(0, len(centroids), step))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of every vector to every centroid."""
        squares = (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T + (vectors**2).sum(axis=1)[:, None]
        return np.sqrt(np.maximum(squares, 0))

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroids found for every vector and their distances, nearest first.

        All vectors move together: each step opens the nearest centroid that is
        still closed, until none is left among the best ``beam``.  A beam whose
        edges would reach all centroids anyway is compared with all at once.
        """
        if beam * NEIGHBOURS >= len(self.centroids):
            distance = self.distances(vectors)
            order = np.argsort(distance, axis=1, kind="stable")[:, :beam]
            return order, np.take_along_axis(distance, order, axis=1)
        n, count = len(vectors), len(self.centroids)
        beam = min(beam, count)
        norms = (self.centroids**2).sum(axis=1)
        lengths = (vectors**2).sum(axis=1)
        distance = np.full((n, count), np.inf)
        opened = np.zeros((n, count), bool)
        rows = np.arange(n)
        distance[:, self.entries] = norms[self.entries] - 2 * vectors @ self.centroids[self.entries].T
        for _ in range(count):
            closed = np.where(opened, np.inf, distance)
            best = closed.argmin(axis=1)
            limit = np.partition(distance, beam - 1, axis=1)[:, beam - 1]
            active = (closed[rows, best] <= limit) & np.isfinite(closed[rows, best])
            if not active.any():
                break
            at, to = rows[active], self.edges[best[active]]
            opened[at, best[active]] = True
            distance[at[:, None], to] = norms[to] - 2 * np.einsum("nd,nkd->nk", vectors[at], self.centroids[to])
        order = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        found = np.take_along_axis(distance, order, axis=1) + lengths[:, None]
        return order, np.sqrt(np.maximum(found, 0))

    def lists_of(self, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of every vector for the lists at most ``ratio`` times as far as the nearest, but ``most`` of them."""
        order, distance = self.search(vectors, 4 * most)
        row, column = np.nonzero(distance[:, :most] <= ratio * np.maximum(distance[:, :1], NO_DISTANCE))
        return row, order[row, column]


def comparable(vector: str):
    """True for vectors that have a direction: no null, no infinite or missing component, not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def fit_graph(rows: DataFrame) -> CentroidGraph:
    """Centroids for the table ``rows`` (id, vector), fitted on at most about SAMPLE_ROWS of them."""
    count = rows.count()
    draw = F.pmod(F.xxhash64(F.lit("graph"), "id"), F.lit(HASH_STEPS))
    sample = rows.where(draw < int(HASH_STEPS * min(1.0, SAMPLE_ROWS / max(count, 1)))).orderBy("id").toPandas()
    if sample.empty:
        return CentroidGraph(np.zeros((1, 1)), np.zeros((1, 1), int), np.zeros(1, int))
    lists = max(1, min(count // LIST_ROWS, len(sample) // SAMPLE_PER_LIST))
    return CentroidGraph.over(unit(np.stack(sample["vector"]).astype(float)), 1 << (lists.bit_length() - 1))


def placed(rows: DataFrame, graph: CentroidGraph, ratio: float, most: int) -> DataFrame:
    """Rows (id, vector) once for every list whose centroid is at most ``ratio`` times as far as the nearest, ``most`` at most."""
    height = max(16, min(1024, TILE // len(graph.centroids)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), height):
                part = batch.iloc[at : at + height]
                row, lists = graph.lists_of(unit(np.stack(part["vector"]).astype(float)), ratio, most)
                for start in range(0, len(row), PLACED_ROWS):
                    cut = slice(start, start + PLACED_ROWS)
                    yield part.iloc[row[cut]].assign(list=lists[cut])

    return rows.mapInPandas(place, "id long, vector array<double>, list int")


def measured_reach(rows: DataFrame, queries: DataFrame, graph: CentroidGraph, k: int) -> tuple[float, int]:
    """How much farther than the nearest list queries must read to meet RECALL of their ``k`` nearest rows.

    The second number is how many lists that are for the query with the most.
    CHECKED different queries are compared with every row.
    """
    some = queries.orderBy(F.xxhash64(F.lit("recall"), "id"), "id").limit(CHECKED).toPandas()
    if some.empty:
        return LIST_RATIO, 1
    asked, first = np.unique(unit(np.stack(some["vector"]).astype(float)), axis=0, return_index=True)
    own = some["id"].to_numpy()[first]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = np.full((len(asked), k), -np.inf)
        vectors = np.zeros((len(asked), k, asked.shape[1]))
        for batch in batches:
            x = unit(np.stack(batch["vector"]).astype(float))
            new = asked @ x.T
            new[own[:, None] == batch["id"].to_numpy()] = -np.inf
            top = np.argsort(-new, axis=1, kind="stable")[:, :k]
            scores = np.concatenate((scores, np.take_along_axis(new, top, axis=1)), axis=1)
            vectors = np.concatenate((vectors, x[top]), axis=1)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores, vectors = np.take_along_axis(scores, best, axis=1), np.take_along_axis(vectors, best[:, :, None], axis=1)
        query, place = np.nonzero(np.isfinite(scores))
        if len(query):
            yield pd.DataFrame({"query": query, "score": scores[query, place], "vector": list(vectors[query, place])})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    found = rows.mapInPandas(compare, "query int, score double, vector array<double>")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "vector").toPandas()
    if found.empty:
        return LIST_RATIO, 1
    distance = graph.distances(asked)
    further = distance / np.maximum(distance.min(axis=1, keepdims=True), NO_DISTANCE)
    row, lists = graph.lists_of(np.stack(found["vector"]), COPY_RATIO, COPIES)
    needed = np.full(len(found), np.inf)
    np.minimum.at(needed, row, further[found["query"].to_numpy()[row], lists])
    ratio = max(LIST_RATIO, float(np.quantile(needed, RECALL, method="higher")) * (1 + 1e-9))
    return ratio, int((further <= ratio).sum(axis=1).max())


def _nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of every query, equal scores by id."""
    out = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id")
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"])
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        asked = np.stack(queries["vector"])
        rough = (unit(asked) @ (vectors / lengths[:, None]).T)
        rough[queries["id"].to_numpy()[:, None] == ids] = -np.inf
        for query, vector, scores in zip(queries["id"], asked, rough):
            # the matrix product rounds by place in the block, so what it can't tell apart is scored anew
            least = np.partition(scores, -k)[-k] if len(scores) > k else -2.0
            near = np.flatnonzero(scores >= max(least - 1e-9, -2.0))
            exact = (vectors[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(best), query), ids[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(
    spark: SparkSession, table: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for every row of ``queries``, its own key left out.

    Columns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller key.  Vectors without a direction take no
    part; all others must have the same length.  Every row is in the index.
    """

    def given(rows: DataFrame) -> DataFrame:
        return rows.where(comparable(vector)).select(
            F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")
        )

    graph = fit_graph(given(table))
    lists = stored(spark, placed(given(table), graph, COPY_RATIO, COPIES), "lists")
    ratio, most = measured_reach(given(table), given(queries), graph, k)
    asked = stored(spark, placed(given(queries), graph, ratio, most), "asked")
    # long lists and their queries are split into blocks; there is one row for each list here
    sizes = lists.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("row_blocks"))
    sizes = sizes.join(asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("query_blocks")), "list")
    sizes = F.broadcast(sizes)

    def in_blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        cut = rows.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)))
        return cut.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    block = ["list", "row_blocks", "query_blocks"]
    found = (
        in_blocks(asked, "query_blocks", "row_blocks")
        .groupBy(*block)
        .cogroup(in_blocks(lists, "row_blocks", "query_blocks").groupBy(*block))
        .applyInPandas(lambda q, r: _nearest_in_block(q, r, k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.dropDuplicates(["query_id", "vec_id"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
