"""From raw documents to packed training sequences, in five stages.

Toxic documents, documents without a recognisable language, all but one of each
group of near copies, and documents that hold benchmark passages are removed;
the rest is packed.  Every stage is written as Parquet before the next one reads
it, so a lost executor costs at most the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language, near_duplicates, packing, toxicity
from tillroll.llm.common import fold_of, labelled_sample, stored
from tillroll.sources.tables import read_table

TOXIC = 0.7


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below TOXIC; a third of the labels is kept for evaluation."""
    labels = read_table(spark, sf_dir, "labels").where(fold_of(F.col("doc_id"), 3) != 1)
    model = toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_PER_CLASS, toxicity.SAMPLE_BYTES))
    return docs.where(toxicity.toxicity_of(model)("text") < TOXIC)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the profiles recognise; texts without letters have none.

    Where no document names its language there are no profiles, and every text with letters stays.
    """
    profiles = language.fit_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(profiles)("text")["language"] != language.UNDETERMINED)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_duplicates.one_of_each(spark, docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
