"""Prepare a document table for language-model training, from raw documents to packed sequences.

Each stage takes (spark, docs, lake folder) and returns what the next one works on:

1. quality: documents that a classifier holds for poor are dropped
2. near duplicates: one document of each group of near copies stays
3. decontamination: documents that hold a benchmark item are dropped
4. personal data: entities and the words that disclose them are taken out of the texts
5. packing: the remaining documents are placed in sequences of 2048 tokens
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.llm import decontamination, near_duplicates, packing, privacy, quality
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder


def _in_small_batches(spark: SparkSession) -> None:
    """Hand documents to Python a thousand at a time: some are very long, and all of a batch lie in memory twice."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def keep_good_documents(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Train on the labelled good documents and drop what scores as poor."""
    _in_small_batches(spark)
    trusted = read_table(spark, lake, "labels").where("quality = 1")
    return quality.drop_poor(docs, quality.train_quality(docs, trusted, F.lit(True)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Keep one document of each near-duplicate group (five-word shingles, similarity 0.8)."""
    _in_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    _in_small_batches(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, lake, "benchmark"))


def take_out_personal_data(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Sanitise the texts; n_chars follows the new text."""
    clean = privacy.remove_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in clean.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Place every remaining document in training sequences."""
    _in_small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", take_out_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, lake: str) -> DataFrame:
    """Run all stages on the lake's documents, each written to the shared folder before the next."""
    docs = read_table(spark, lake, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, lake), run_folder(spark, f"corpus_{name}"))
    return docs
