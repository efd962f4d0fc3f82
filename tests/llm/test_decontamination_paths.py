"""The report is the same whether the benchmark's windows are broadcast or shuffled."""

import pytest

from tillroll.llm import decontamination
from tillroll.llm.common import labelled_sample


def test_shuffled_windows_give_the_same_report(spark, sf_small, monkeypatch):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(None, "one two"), (7001, None), (7002, ""), (7003, "one two"), (7003, "one two")], "doc_id long, text string")
    documents = documents.unionByName(odd)
    benchmark = spark.read.parquet(f"{sf_small}/benchmark.parquet").selectExpr("CAST(item_id AS string) AS item_id", "text")
    benchmark = benchmark.unionByName(spark.createDataFrame([("short", "One, two"), ("none", None)], "item_id string, text string"))

    def report():
        return sorted(map(str, decontamination.contamination_report(documents, benchmark).collect()))

    broadcast = report()
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert report() == broadcast and len(broadcast) == documents.count()


@pytest.mark.parametrize("most", [decontamination.BROADCAST_TEXTS, 0])
def test_clean_documents_are_picked_where_they_are_read(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "BROADCAST_TEXTS", most)
    passage = " ".join(f"w{k}" for k in range(12))
    rows = [(1, f"before {passage} after"), (1, "clean"), (2, None), (None, passage), (None, "clean"), (3, "w1 w2 w3")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the documents were many
    try:
        clean = decontamination.without_contaminated(documents, benchmark)
        plan = clean._jdf.queryExecution().sparkPlan().toString()
        assert {tuple(r) for r in clean.collect()} == {(1, "clean"), (2, None), (None, "clean"), (3, "w1 w2 w3")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("SortMergeJoin" in plan) == (most == 0)


def test_labelled_samples_are_bounded_by_bytes(spark):
    documents = spark.createDataFrame([(k, "x" * 10_000) for k in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, toxic int")
    sample = labelled_sample(documents, labels, "toxic", 1000, 200_000)
    assert set(sample["label"]) == {0, 1} and sample["text"].str.len().sum() <= 200_000
