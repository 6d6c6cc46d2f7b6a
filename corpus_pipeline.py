"""The corpus pipeline: from a raw ``documents`` table to token ids for training.

Every stage takes (spark, docs, root) and returns the documents it keeps, with the
columns of ``documents``; the last returns token ids.  ``root`` holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import decontamination, personal_data, piece_encoding, simhash, toxicity
from tickerflow.llm.storage import stored, without


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that a classifier trained on ``labels`` rejects."""
    model = toxicity.learn_from_tables(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=3)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that share a window of words with ``benchmark``."""
    windows = stored(decontamination.benchmark_windows(spark.read.parquet(f"{root}/benchmark.parquet")), "benchmark-windows")
    return without(docs, decontamination.shared_windows(docs, windows).select("doc_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in every text by its kind; ``n_chars`` follows the new text."""
    model = personal_data.train(docs.where("text IS NOT NULL"))
    return personal_data.redact(docs, model).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, from the byte-pair model in the folder ``TOKENIZER_DIR``."""
    return piece_encoding.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("personal-data", redact_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
