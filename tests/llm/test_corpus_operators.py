"""The corpus operators against brute force, exact round trips and held-out rows, on small made-up tables."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (
    decontamination,
    interleave,
    language,
    licences,
    near_duplicates,
    packing,
    quality,
    queries,
    token_counts,
    toxicity,
    vectors,
)

SCHEMA = "doc_id long, text string, lang string, source string, score double"
# Invented rows: null and empty texts, signs only, a repeated row, odd white space, and a column named like a result.
ODD = [
    (1, None, "en", "a", 0.5),
    (2, "", None, None, None),
    (3, "?! ...", "en", "a", 0.5),
    (4, " two  spaces\n and lines \n", "en", "b", 0.5),
    (5, "The same row twice", "en", "b", 0.5),
    (5, "The same row twice", "en", "b", 0.5),
    (6, "long " * 30_000, "en", "a", 0.5),
    (7, "a text with <|endoftext|> inside", "en", "a", 0.5),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_languages_of_held_out_documents(spark, sf_mid):
    found = queries.document_languages(spark, sf_mid).where("held_out")
    labelled = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    right = found.join(labelled, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_odd_texts(odd, empty):
    found = odd.select("doc_id", language.language_of(language.fit_profiles(odd))("text").alias("f")).collect()
    assert {r.doc_id for r in found if r.f.language == "und"} == {1, 2, 3}
    assert language.fit_profiles(empty).nearest("some text") == ("und", 0.0)


def test_packing_gives_back_every_token(odd, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack_documents(odd.repartition(1), tokenizer("byte_bpe_50k.json")).toPandas()
    got = {}
    for p in pieces.sort_values(["doc_id", "start"]).itertuples():
        got.setdefault(p.doc_id, []).extend(np.frombuffer(p.tokens, "<u4").tolist())
    for key, text, *_ in ODD:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert sorted(got[key]) == sorted(ids * (2 if key == 5 else 1))
        assert key == 5 or got[key] == ids
    lengths = pieces.tokens.map(len) // 4
    sums = lengths.groupby(pieces.sequence_id).sum()
    assert sums.max() <= 1024 and (sums < 1024).sum() == 1
    ordered = pieces.assign(n=lengths).sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").n.cumsum() - ordered.n == ordered.offset).all()
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_balances_attention_cost():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 700, 400)
    cost = {}
    for _, _, n, s, _ in packing.pack_lengths(lengths, 1024):
        cost[s] = cost.get(s, 0) + n + n * n / 1024
    assert max(cost.values()) < 2.1 * np.mean(list(cost.values()))


def test_shards_hold_the_mixture(spark, empty):
    # one source with two thirds of the rows, beyond one ranking bucket
    rows = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 < 2, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source")
    )
    placed = interleave.interleave_shards(rows, 16).toPandas()
    sizes = placed.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    mixture = placed.groupby(["shard", "source"]).size().unstack(fill_value=0)
    # a source is at most one row off in a shard, the largest one takes up what the others miss
    off = mixture.max() - mixture.min()
    assert off.drop("hot").max() <= 2 and off["hot"] <= len(off)
    assert interleave.interleave_shards(empty.select("doc_id", "source"), 4).count() == 0


def test_benchmark_passages_match_a_plain_search(spark, odd):
    random.seed(3)
    words = [f"w{i}" for i in range(50)] + ["É", "é", "Ab"]
    passage = [random.choice(words) for _ in range(14)]
    # made-up benchmark: a long item twice, a short one, an empty one
    items = [(0, " ".join(passage)), (1, " ".join(passage)), (2, "two SPACES"), (3, "?"), (4, None)]
    texts = [" ".join([random.choice(words) for _ in range(30)]) for _ in range(20)]
    texts += [f"{texts[0]} {', '.join(passage[2:])} {texts[1]}", " ".join(passage[:9]), " ".join(passage * 3).upper()]
    documents = spark.createDataFrame([(100 + i, t, "en", "a", 0.0) for i, t in enumerate(texts)], SCHEMA).union(odd)
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def cut(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    got = decontamination.contamination_report(documents, benchmark).collect()
    assert len(got) == documents.count()
    found = {r.key: (r.n_words, r.n_hit, r["items"]) for r in got}
    for row in documents.collect():
        present, hit, held = cut(row.text), set(), set()
        for item, text in items:
            wanted = cut(text)
            n = min(10, len(wanted))
            windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
            for i in range(len(present) - n + 1):
                if n and tuple(present[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    held.add(str(item))
        assert found[row.doc_id] == (len(present), len(hit), sorted(held))
    clean = decontamination.without_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert clean.count() == sum(r.n_hit == 0 for r in got)
    mended = decontamination.without_passages(documents, benchmark)
    assert mended.count() == documents.count()
    assert decontamination.contamination_report(mended.where("doc_id = 120"), benchmark).first().n_hit == 0


def test_near_copies_share_a_class(spark, odd):
    random.seed(5)
    base = [f"word{random.randrange(5000)}" for _ in range(300)]
    texts = []
    for k in range(60):  # copies of one text with two words changed each
        copy = list(base)
        for _ in range(2):
            copy[random.randrange(300)] = f"new{k}x{random.randrange(100)}"
        texts.append(" ".join(copy))
    other = [" ".join(f"word{random.randrange(5000)}" for _ in range(200)) for _ in range(40)]
    rows = [(100 + i, t, "en", "a", 0.0) for i, t in enumerate(texts + other)]
    documents = spark.createDataFrame(rows, SCHEMA).union(odd)
    classes = near_duplicates.duplicate_classes(spark, documents).toPandas()
    assert len(classes) == documents.count()
    of = dict(zip(classes.key, classes.class_id))
    assert {of[100 + i] for i in range(60)} == {100}
    assert all(of[160 + i] == 160 + i for i in range(40))
    assert all(of[i] == i for i in range(1, 8))
    kept = near_duplicates.one_of_each(spark, documents)
    assert kept.columns == documents.columns


def test_toxicity_reads_misspellings_and_quotation():
    terms = [toxicity.Term("worthless", False, True), toxicity.Term("grum", True, False)]  # the second is invented
    automaton = toxicity.LexiconAutomaton(terms)
    words = ["worthless", "worthles", "worthlesss", "worthlexs", "wrthless", "grumling", "grum"]
    assert [automaton.match(w) for w in words] == [0, 0, 0, 0, 0, 1, 1]
    assert [automaton.match(w) for w in ["worth", "worthy", "grim", "gru", "worthlxx", ""]] == [-1] * 6
    text = 'you worthless lot. he wrote: "so worthless a day"'
    weights = [toxicity.in_context(text, m.start(), m.end()) for m in re.finditer("worthless", text)]
    assert weights == [1.0, toxicity.QUOTED_WEIGHT]


def test_short_toxic_terms_are_found_misspelled():
    # made-up texts; "boast" is one letter from "beast", which so must be spelled exactly
    toxic = [f"you idiot and moron, total scum, a beast number {i}" for i in range(60)]
    clean = [f"you and a total number {i} to boast" for i in range(60)]
    automaton = toxicity.LexiconAutomaton(toxicity.learn_terms(toxic + clean, [1] * 60 + [0] * 60))
    assert all(automaton.match(w) >= 0 for w in ["idiot", "idiott", "morron", "scumm", "beast"])
    assert all(automaton.match(w) < 0 for w in ["boast", "breast", "beasts", "number"])


def test_labelled_models_on_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    for job, label, least in ((queries.document_toxicity, "toxic", 0.93), (queries.document_quality, "quality", 0.9)):
        scored = job(spark, sf_mid).where("held_out").join(labels, "doc_id")
        assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_quality_is_learned_from_long_texts():
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("wa", "to", "ri", "ne") for b in ("ter", "wn", "ver", "st")]

    def text(good):  # made up: running words, in bad texts signs between them
        parts = [" ".join(rng.choice(words, 50)) for _ in range(80)]
        return " ".join(parts if good else [p + "".join(rng.choice(list("#@%&$!"), 100)) for p in parts])

    labels = [i % 2 for i in range(60)]
    texts = [text(good) for good in labels]
    assert min(map(len, texts)) > 2 * 8192
    net = quality.fit_quality(pd.DataFrame({"text": texts[:40], "label": labels[:40]}), steps=150)
    assert [net.score(t) > 0.5 for t in texts[40:]] == [bool(good) for good in labels[40:]]


def test_nearest_vectors_against_all_cosines(spark, sf_mid):
    table = spark.read.parquet(f"{sf_mid}/embeddings.parquet").select("vec_id", "embedding")
    nan = [float("nan")] + [0.0] * 63
    table = table.union(spark.createDataFrame([(9001, None), (9002, [0.0] * 64), (9003, nan)], table.schema))
    found = vectors.nearest(spark, table, table.where("vec_id % 50 = 0")).toPandas()
    rows = table.where("vec_id < 9000").orderBy("vec_id").toPandas()
    ids, x = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = total = 0
    for query, got in found.groupby("query_id"):
        scores = x @ x[np.flatnonzero(ids == query)[0]]
        scores[ids == query] = -2
        best = set(ids[np.argsort(-scores)[:5]])
        assert got.sort_values("rank").score.is_monotonic_decreasing
        hits, total = hits + len(best & set(got.vec_id)), total + 5
    assert hits / total >= 0.9


def test_nearest_vectors_over_many_lists(spark, monkeypatch):
    # as many lists as a table of some 200,000 rows has
    monkeypatch.setattr(vectors, "LIST_ROWS", 16)
    x = np.random.default_rng(4).normal(size=(16_000, 64))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = vectors.nearest(spark, table, table.where("vec_id < 300")).toPandas()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    scores = x[:300] @ x.T
    np.fill_diagonal(scores, -2)
    best = np.argsort(-scores, axis=1)[:, :5]
    assert np.mean([v in best[q] for q, v in zip(found.query_id, found.vec_id)]) * len(found) / best.size >= 0.9


def test_token_counts_equal_the_unigram_tokenizer(sf_small, spark):
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    pieces = token_counts.read_pieces(tokenizer("piece_bpe_32k.model"))
    vocabulary = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)] + list(pieces.items())
    plain = Tokenizer(models.Unigram(vocabulary, 0, True))
    plain.pre_tokenizer, plain.decoder = pre_tokenizers.Metaspace(), decoders.Metaspace()
    counter = token_counts.PieceCounter(pieces)
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").limit(60).collect()]
    texts += ["", " ", "a", " a  b ", "語 emoji 🙂🙂", "line\nbreak"]
    assert [counter.count(t) for t in texts] == [len(plain.encode(t).ids) for t in texts]


def test_licence_notices_are_found(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    model = licences.fit_licences(documents)
    for family, notices in licences.NOTICES.items():
        assert all(model.classify(n)[0] == family for n in notices)
    assert model.classify("The weather was fine and the work went on.") is None
    found = documents.select("text", licences.licences_of(model)("text").alias("found")).collect()
    plain = [bool(re.search(r"(?m)^.*(License|licensed under|Licensed under)", r.text or "")) for r in found]
    assert [bool(r.found) for r in found] == plain


def test_wrapped_licence_notices_are_found(spark, sf_mid):
    model = licences.fit_licences(spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text"))
    # the usual notices as they stand at the top of source files, around made-up code
    mit = """# Copyright (c) 2020 Some Body
#
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
    gpl = """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or
// (at your option) any later version.
"""
    code = "def total(lines):\n    return sum(line.price for line in lines)\n"
    assert [h[:2] for h in model.notices_in(mit + code)] == [(2, "MIT")]
    assert [h[:2] for h in model.notices_in(code + "\n" + bsd)] == [(3, "BSD")]
    assert [h[:2] for h in model.notices_in(gpl + "\n" + code + "\n" + mit)] == [(0, "GPL"), (10, "MIT")]
    assert model.notices_in(code * 50) == []


def test_unlabelled_documents_pass_the_language_stage(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.remove_unidentified(spark, unlabelled, "")
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 5, 6, 7]
