"""From raw documents to clean, tokenised ones, in five steps.

Each step takes ``(spark, docs, sf_dir)`` and returns a DataFrame; what it
returns is stored as Parquet and read again as the next step's ``docs``.  All
but the last return the columns of the documents table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import benchmark_overlap, byte_tokens, near_duplicates, repeated_passages, weak_labels
from flightlens.sources.sinks import checkpoint_base


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    weights = weak_labels.fit_classifier(docs, weak_labels.good_ratings(spark, sf_dir))
    return weak_labels.classify(docs, weights).where("kept").select("source.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; texts without any stay as they are."""
    cut = repeated_passages.remove_repeated_passages(docs, carry=docs.columns)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("source.text"))
    new = {"text": text, "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("source.n_chars"))}
    return cut.where("n_removed = 0 or n_removed < n_words").select(*[new.get(c, F.col(f"source.{c}")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_overlap.benchmark_matches(docs, benchmark, carry=docs.columns).where("not contaminated").select("source.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left, and the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_tokens.decode_ids(byte_tokens.encode_texts(docs, file), file)


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("byte-level tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to ``documents``; every step's table lies in a new folder
    of the shared checkpoint storage."""
    folder = f"{checkpoint_base(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
