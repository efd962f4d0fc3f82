"""Ranked search against the score of every document."""

import math
import re
from collections import Counter

import numpy as np

from tillroll.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(documents, items, k=50):
    """The same result from all documents; both are (key, text)."""
    counts = [(key, Counter(terms(text))) for key, text in documents]
    counts = [(key, c, sum(c.values())) for key, c in counts if c]
    total, length = len(counts), sum(n for *_, n in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c, n in counts:
            m = 100 - 50 + 50 * n * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) & c.keys()
            )
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_terms_equal_the_pattern():
    for text in ["ÀB c_d E9-f", "", None, "\x1c\x85 ß İstanbul\ta b", "漢字 Z"]:
        assert [t.decode() for t in ranked_search.terms_of(text)] == terms(text)


def test_job_equals_every_score(spark, sf_small):
    documents = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    assert sorted(map(tuple, queries.benchmark_search(spark, sf_small).collect())) == every_score(documents, items)


def test_odd_rows_and_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 2)
    documents = [(1, "red fox"), (2, "red fox"), (3, None), (4, ""), (5, "--"), (6, "Red " * 5000 + "hen"), (7, "blue hen"), (8, "owl")]
    items = [("a", "the red fox"), ("b", None), ("c", "hen"), ("d", "nothing here"), ("e", "OWL fox")]
    table = spark.createDataFrame([(*r, 1) for r in documents], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(*r, 1) for r in [*items, items[0]]], "item_id string, text string, rank int")
    found = ranked_search.best_documents(spark, table, asked, k=2)
    assert sorted(map(tuple, found.collect())) == every_score(documents, items, k=2)
    assert ranked_search.best_documents(spark, table.limit(0), asked).count() == 0
    assert ranked_search.best_documents(spark, table, asked.limit(0)).count() == 0


def test_blocks_are_skipped_without_loss():
    """Two topics: once an item has its best documents, blocks of the other topic stay closed."""
    draw = np.random.default_rng(5)
    weights = draw.integers(1, 3000, 60)
    topics = np.repeat([0, 1], 30)
    shares = np.zeros((2000, 60), np.float32)
    for row in shares:
        own = np.flatnonzero(topics == draw.integers(2))
        row[draw.choice(own, 12, replace=False)] = draw.integers(1, 1_000_000, 12)
        row[draw.integers(60)] = 1000
    own = [np.flatnonzero(topics == t)[:8] for t in (0, 1)] + [np.arange(25, 35)]
    items = [ranked_search.Item(t, weights[t], np.empty(0, np.int64), np.empty(0, np.int64)) for t in own]
    read = [ranked_search.search_segment(np.arange(at, at + 500), shares[at : at + 500], items, 5) for at in range(0, 2000, 500)]
    for item, places in zip(items, own):
        scores = shares[:, places].astype(np.int64) @ weights[places]
        best = np.lexsort((np.arange(2000), -scores))[:5]
        assert item.ids.tolist() == best.tolist() and item.scores.tolist() == scores[best].tolist()
    assert read[-1] < 0.8 * read[0]
