"""Near-duplicate classes against a comparison of all pairs."""

import random

import numpy as np
import pandas as pd
import pytest

from tillroll.llm import near_duplicates as nd


def all_pairs_classes(texts, weights, similarity=nd.SIMILARITY):
    """Least index of every text's class when all pairs are compared by weighted Jaccard similarity."""
    sets = []
    for text in texts:
        found, counts = nd.shingles(text)
        sets.append(dict(zip(found.tolist(), weights.of(found, counts).tolist())))
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            common = sum(min(w, sets[j][s]) for s, w in sets[i].items() if s in sets[j])
            total = sum(sets[i].values()) + sum(sets[j].values()) - common
            if texts[i] == texts[j] or (total and common / total >= similarity):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(texts))]


def templated_pages(pages, template_words, own_words, edits, seed=2):
    """Made-up pages that share a template, each followed by a near copy of itself."""
    draw = random.Random(seed)
    template = [f"t{draw.randrange(10**6)}" for _ in range(template_words)]
    out = []
    for _ in range(pages):
        own = [f"w{draw.randrange(10**9)}" for _ in range(own_words)]
        page = template[: template_words // 2] + own + template[template_words // 2 :]
        copy = list(page)
        for _ in range(edits):
            copy[draw.randrange(len(copy))] = f"e{draw.randrange(10**9)}"
        out += [" ".join(page), " ".join(copy)]
    return out


def test_equal_to_comparing_all_pairs(spark):
    draw = random.Random(4)
    texts = templated_pages(20, 150, 30, 2) + templated_pages(20, 60, 80, 3, seed=9)
    base = [f"b{k}" for k in range(120)]
    for _ in range(40):  # copies with a few to many changed words
        text = list(base)
        for _ in range(draw.randrange(9)):
            text[draw.randrange(120)] = f"c{draw.randrange(10**6)}"
        texts.append(" ".join(text))
    texts += ["", "--", "one two", "one two", "One, two!", "three"]
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, class_id string")
    found = {r["key"]: r["class_id"] for r in nd.duplicate_classes(spark, documents).collect()}
    assert [found[k] for k in range(len(texts))] == all_pairs_classes(texts, nd.fit_weights(documents))


def test_pages_of_one_template_dont_hide_copies(spark):
    texts = templated_pages(700, 170, 36, 3)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    similar = nd.similarity_under(nd.fit_weights(documents)).func
    pairs = similar(pd.Series(texts[::2]), pd.Series(texts[1::2]))
    found = {r["key"]: r["class_id"] for r in nd.duplicate_classes(spark, documents).collect()}
    lost = [k for k, s in enumerate(pairs) if s >= nd.SIMILARITY and found[2 * k] != found[2 * k + 1]]
    # the bands themselves may miss one pair in a few hundred that is barely similar
    assert (pairs >= nd.SIMILARITY).sum() > 500 and len(lost) <= 2
    assert len(set(found.values())) >= 700  # different pages stay apart


def test_rare_shingles_of_similar_texts_meet(spark):
    """The exactness of the last step: similar texts always share a rare shingle."""
    texts = templated_pages(60, 80, 60, 5)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = nd.fit_weights(documents)
    rare = nd.rare_shingles(weights, weights, nd.SIMILARITY).func(pd.Series(texts))
    similar = nd.similarity_under(weights).func
    for k in range(0, len(texts), 2):
        if similar(pd.Series([texts[k]]), pd.Series([texts[k + 1]]))[0] >= nd.SIMILARITY:
            light, heavy = sorted((k, k + 1), key=lambda i: rare["total"][i])
            assert {r["shingle"] for r in rare["rare"][light] if r["short"]} & {r["shingle"] for r in rare["rare"][heavy]}


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, rows int, key string"
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(1, text, 1, "x"), (1, text, 1, "x"), (2, text, 1, "x"), (3, None, 1, "x"), (3, None, 1, "x"), (4, "other", 1, "x")]
    kept = nd.one_of_each(spark, spark.createDataFrame(rows, schema))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, text), (3, None), (4, "other")] and kept.columns == ["doc_id", "text", "rows", "key"]
    assert nd.one_of_each(spark, spark.createDataFrame([], schema)).count() == 0


def test_no_round_of_roots_is_written_twice(spark, monkeypatch):
    written, store = [], nd.stored

    def recorded(spark, rows, purpose):
        out = store(spark, rows, purpose)
        if purpose == "roots":
            written.append(sorted(map(tuple, out.collect())))
        return out

    monkeypatch.setattr(nd, "stored", recorded)
    chain = spark.createDataFrame([(k, k + 1) for k in range(12)], "node long, leader long")
    assert sorted(map(tuple, nd.connected(spark, chain).collect())) == [(k, 0) for k in range(13)]
    assert all(a != b for a, b in zip(written, written[1:-1]))  # only the last round changes nothing


def test_only_compared_texts_are_shuffled_and_only_once(spark, monkeypatch):
    plans, store = [], nd.stored

    def recorded(spark, rows, purpose):
        if purpose == "compared":
            plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return store(spark, rows, purpose)

    monkeypatch.setattr(nd, "stored", recorded)
    documents = spark.createDataFrame(list(enumerate(templated_pages(20, 60, 80, 3))), "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the texts were many
    try:
        nd.duplicate_classes(spark, documents)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == nd.LEADER_ROUNDS + 1
    assert all(p.count("SortMergeJoin") == 1 and p.count("BroadcastHashJoin") == 2 for p in plans)


@pytest.mark.parametrize("most", [nd.BROADCAST_NODES, 0])
def test_repeated_rows_add_no_links(spark, monkeypatch, most):
    monkeypatch.setattr(nd, "BROADCAST_NODES", most)  # 0: nothing is few enough to be sent to every task
    rows = list(enumerate(templated_pages(10, 60, 80, 2)))
    once, twice = (nd.duplicate_classes(spark, spark.createDataFrame(r, "doc_id long, text string")) for r in (rows, rows * 2))
    assert sorted(map(tuple, twice.distinct().collect())) == sorted(map(tuple, once.collect()))
    assert twice.count() == 2 * len(rows) and once.where("n_links > 0").count() > 10


@pytest.mark.parametrize("most", [nd.BROADCAST_NODES, 0])
@pytest.mark.parametrize("copies", [1, 5])  # most documents stay, or most go
def test_documents_are_picked_where_they_are_read(spark, monkeypatch, most, copies):
    monkeypatch.setattr(nd, "BROADCAST_NODES", most)
    texts = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(20)]
    rows = [(k, text) for k, text in enumerate(texts + texts[:5] * copies)] + [(None, texts[0]), (None, None)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the documents were many
    try:
        kept = nd.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"))
        plan = kept._jdf.queryExecution().sparkPlan().toString()
        assert {r["doc_id"] for r in kept.collect()} == {None, *range(20)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("SortMergeJoin" in plan) == (most == 0)
