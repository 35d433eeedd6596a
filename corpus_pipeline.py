"""Corpus preparation: stages that turn raw documents into packed training sequences.

Each stage takes what the one before kept, is written as a table and read again,
so a lost executor repeats a stage's part and not the whole run.  Null texts count as
empty and repeated rows as copies; a table without rows gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm import decontamination, harmonic_packing, near_copies, pii_tagger, quality_classifier
from streamloom.llm.common import free_name, read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from a bounded sample of the labelled ones."""
    model, score = quality_classifier.train(docs, read_table(spark, base_dir, "labels")), free_name(docs, "score")
    return quality_classifier.score(docs, model, into=score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of copies and near-copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return (pii_tagger.redact(docs, pii_tagger.train(docs))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens; needs the environment variable TOKENIZER_DIR."""
    return harmonic_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, base_dir)
