"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives
from tillroll.llm.hard_negatives import Coded, rotation


def all_pairs(rows, is_anchor, positives=5, negatives=5):
    """The same result from every pair; rows are (key, label, vector)."""
    out = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-int(np.dot(vector, v)), k, own) for k, own, v in rows if k != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(k, -s) for s, k, own in scores if own != label and 80 * -score <= 100 * -s <= 100 * -score]
            out += [(anchor, positive, rank, k, -score, s) for rank, (k, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("dimensions", [3, 64, 130])
def test_intervals_hold_the_exact_scores(dimensions):
    draw = np.random.default_rng(dimensions)
    rows, anchors = draw.integers(-300, 300, (500, dimensions)), draw.integers(-300, 300, (40, dimensions))
    rows[0] = 0
    anchors[0] = 0
    turn = rotation(dimensions)
    low, high = Coded.of(rows @ turn).intervals(anchors @ turn)
    exact = anchors @ rows.T
    assert ((low <= exact) & (exact <= high)).all()
    widest = np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(rows, axis=1)
    assert (high - low).mean() < 0.5 * 2 * widest.mean()


def test_equal_to_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 150)  # several blocks
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 10)
    draw = np.random.default_rng(3)
    centres = draw.integers(-60, 60, (6, 20))
    rows = [(k, int(draw.integers(3)), (centres[k % 6] + draw.integers(-40, 40, 20)).tolist()) for k in range(600)]
    rows += [(k, k % 3, rows[0][2]) for k in range(600, 640)]  # ties
    odd = [(700, None, rows[0][2]), (701, 1, None), (702, 1, [None] * 20), (3, *rows[3][1:])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<int>, id string")
    found = hard_negatives.hard_negatives(spark, table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda k: k % 10 == 0)


def test_empty_and_single_label_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<int>")
    assert hard_negatives.hard_negatives(spark, empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(k, 1, [k, 1]) for k in range(5)], empty.schema)
    assert hard_negatives.hard_negatives(spark, alone, F.lit(True)).count() == 0


def test_job_equals_all_pairs(spark, sf_mid):
    from tillroll.llm import queries

    table = spark.read.parquet(f"{sf_mid}/embeddings.parquet").collect()
    rows = [
        (r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], np.floor(256 * np.array(r["embedding"], float)).astype(int))
        for r in table
    ]
    assert sorted(map(tuple, queries.label_hard_negatives(spark, sf_mid).collect())) == all_pairs(rows, lambda k: k % 100 == 0)
