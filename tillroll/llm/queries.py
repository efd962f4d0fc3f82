"""The corpus jobs over the tables of a folder, each ``job(spark, table_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    fertility,
    hard_negatives,
    interleave,
    language,
    licences,
    near_duplicates,
    packing,
    quality,
    ranked_search,
    token_counts,
    toxicity,
    vectors,
)
from tillroll.llm.common import fold_of, labelled_sample
from tillroll.sources.tables import read_table

SHARDS = 16


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of the labelled ones."""
    documents = read_table(spark, source_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    profiles = language.fit_profiles(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.language_of(profiles)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    documents = read_table(spark, source_dir, "documents")
    pieces = packing.pack_documents(documents, _tokenizer("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def interleaved_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place of every document, each shard holding the sources in the mixture of the whole."""
    documents = read_table(spark, source_dir, "documents")
    written = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        "source",
        (F.octet_length(written) + 1).cast("long").alias("size"),
        F.crc32(written.cast("binary")).alias("text_crc32"),
    )
    placed = interleave.interleave_shards(rows, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and of which items."""
    report = decontamination.contamination_report(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )
    return report.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    classes = near_duplicates.duplicate_classes(spark, read_table(spark, source_dir, "documents"))
    return classes.select(F.col("key").alias("doc_id"), "class_id", "n_links")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, source_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(labelled_sample(documents, labels, "toxic", toxicity.SAMPLE_PER_CLASS, toxicity.SAMPLE_BYTES))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, source_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    net = quality.fit_quality(labelled_sample(documents, labels, "quality", quality.SAMPLE_PER_CLASS, quality.SAMPLE_BYTES))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_of(net)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return vectors.nearest(spark, embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of every document under the unigram reading of a public vocabulary."""
    count = token_counts.token_count_of(_tokenizer("piece_bpe_32k.model"))
    return read_table(spark, source_dir, "documents").select("doc_id", count("text").alias("n_tokens"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in every document, by paragraph."""
    documents = read_table(spark, source_dir, "documents")
    return documents.select("doc_id", licences.licences_of(licences.fit_licences(documents))("text").alias("notices"))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts of every document and whether it passes the quality rules."""
    documents = read_table(spark, source_dir, "documents")
    return fertility.quality_rules(spark, documents, [_tokenizer("byte_bpe_multi_50k.tiktoken")])


def label_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors of another label that are almost as near to every hundredth one as its five nearest of its own label.

    Every seventh vector carries the label after its own, as a share of wrong labels to mine against.
    """
    embeddings = read_table(spark, source_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    rows = embeddings.where(finite).select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives.hard_negatives(spark, rows, F.col("vec_id") % 100 == 0)


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that share most with every benchmark item."""
    return ranked_search.best_documents(spark, read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
