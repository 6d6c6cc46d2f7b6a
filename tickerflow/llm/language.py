"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, runs of anything but letters become one space, and every
1-, 2- and 3-gram is hashed into a fixed number of buckets.  Training counts
n-grams per language with a Spark aggregate; the log-probability matrix, one row
per bucket and one column per language, is small and broadcast.  Tasks score whole
texts as sparse rows: they gather and add up the matrix rows of a text's n-grams.

Defined cases: a null text or one without letters is ``und`` with score 0, and so
is every text if there was no labelled text to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.training import fold, labelled_sample

UNDETERMINED = "und"
BUCKET_BITS = 16
#: N-grams that are looked up at a time, which bounds the memory of a long text.
SLICE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # float32, one row per bucket, one column per language


#: For every code point up to the last letter and one more, whether it is a letter.
LETTERS = np.array([chr(c).isalpha() for c in range(0x323B1)])


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams of a text's letters; empty if it has none."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = LETTERS[np.minimum(points, len(LETTERS) - 1)]
    if not letter.any():
        return np.empty(0, np.uint32)
    c = np.where(letter, points, np.uint32(32))
    c = np.concatenate(([np.uint32(32)], c[letter | np.append(True, letter[:-1])], [np.uint32(32)]))
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ c[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ c[2:]) * np.uint32(0xC2B2AE35)
    return np.concatenate((one, two, three)) >> np.uint32(32 - BUCKET_BITS)


def train(labelled: DataFrame, per_language: int = 5000, smoothing: float = 0.5) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language of doc_id, ``text``, ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                held += np.bincount(ngram_buckets(text.as_py()), minlength=1 << BUCKET_BITS)
        for lang, held in counts.items():
            seen = np.flatnonzero(held)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(held[seen])],
                                  ["lang", "bucket", "n"])

    sample = labelled_sample(labelled.where("text IS NOT NULL").select("doc_id", "text", "lang"), "lang", per_language)
    counts = (
        sample.select("lang", "text").mapInArrow(count, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language and its share of the posterior.

    Naive Bayes takes n-grams for independent, which makes it overconfident on
    long texts; the evidence is divided by the root of their number.
    """
    grams = ngram_buckets(text or "")
    if not len(grams) or not model.languages:
        return UNDETERMINED, 0.0
    logs = sum(model.log_probs[grams[i:i + SLICE]].sum(axis=0, dtype=np.float64) for i in range(0, len(grams), SLICE))
    odds = np.exp((logs - logs.max()) / np.sqrt(len(grams)))
    return model.languages[int(logs.argmax())], float(odds.max() / odds.sum())


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document's whole text."""
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.log_probs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in batches:
            found = [identify(text.as_py(), model) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train(documents.where(~held_out))
    return predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
