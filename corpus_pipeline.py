"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return
documents with their own columns; the last returns the packed pieces. Write a
stage's result before the next stage starts: that deletes the tables which the
one before made on its way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadence.llm import exact_dedup, near_dedup, packing, pii, quality
from cadence.llm.common import drop_stored, store
from cadence.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules, from hosts that mostly do."""
    drop_stored(spark, docs)
    return quality.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    drop_stored(spark, docs)
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    drop_stored(spark, docs)
    return near_dedup.drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by their kind."""
    drop_stored(spark, docs)
    return pii.redact(docs, pii.fit_detector(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's tokens, with their place in sequences of 1024."""
    drop_stored(spark, docs)
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}", result=True)
    return docs
