"""Text quality by co-training a content view and a metadata view.

One classifier sees only how a text is written: shares of letters, capitals and
symbols, repetition, word lengths.  The other sees only its metadata: source,
language and length.  Over some rounds each labels unlabelled documents it is sure
about, and the other learns from them.  A logistic regression on held-out labelled
documents then calibrates and combines both views, so that a view without
information gets no say.  The models are fitted on bounded samples; every whole
text is scored.

Defined cases: null and empty texts count as texts without words; null metadata is a
value of its own; without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored
from tickerflow.llm.training import fit_logistic, labelled_sample, predict_logistic

METADATA = ["source", "lang", "n_chars"]
#: Hash buckets of each categorical metadata column.
BUCKETS = 32


def _byte_classes() -> np.ndarray:
    """Class of each byte: 0 white space, 1 capital, 2 letter (or part of one), 3 digit, 4 sentence mark, 5 other."""
    classes = np.full(256, 5, np.uint8)
    classes[[9, 10, 11, 12, 13, 32]] = 0
    classes[65:91], classes[97:123], classes[128:], classes[48:58] = 1, 2, 2, 3
    classes[[ord(c) for c in ".,;:?'\"()-"]] = 4
    return classes


BYTE_CLASSES = _byte_classes()


def content_features(text: str | None) -> list[float]:
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    classes = np.bincount(BYTE_CLASSES[np.frombuffer(raw, np.uint8)], minlength=6) / size
    repeated = sum(map(eq, words, words[1:])) / n
    return [*classes[1:], repeated, len(set(words)) / n, np.log1p(len(words)) / 10, min(size / n, 40) / 20, float(not words)]


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    out = [0.0] * (2 * BUCKETS)
    for i, value in enumerate((source, lang)):
        out[i * BUCKETS + zlib.crc32(repr(value).encode()) % BUCKETS] = 1.0
    return [*out, np.log1p(max(0, n_chars or 0)) / 10, float(n_chars is None)]


@dataclass(frozen=True)
class QualityModel:
    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return predict_logistic(self.combined, _views(self.content, self.metadata, content, metadata))


def _views(content: np.ndarray, metadata: np.ndarray, x: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Log odds of both views."""
    return np.stack([x @ content[:-1] + content[-1], z @ metadata[:-1] + metadata[-1]], axis=1)


def co_train(x: np.ndarray, z: np.ndarray, y: np.ndarray, held: np.ndarray,
             rounds: int = 3, sure: float = 0.97, share: float = 0.2) -> QualityModel:
    """Fit both views; ``y`` is nan where a row has no label, and ``held`` rows only calibrate.

    In each round a view passes on up to ``share`` of the unlabelled rows, those it
    gives a probability of at least ``sure`` either way.
    """
    known, pool = ~np.isnan(y) & ~held, np.flatnonzero(np.isnan(y))
    views, labels = (x, z), [np.where(known, y, np.nan) for _ in range(2)]
    for turn in range(rounds + 1):
        weights = []
        for view, own in zip(views, labels):
            usable = ~np.isnan(own)
            weights.append(fit_logistic(view[usable], own[usable], ridge=0.1))
        if turn < rounds:
            for i in (0, 1):
                p = predict_logistic(weights[i], views[i][pool])
                order = np.argsort(-np.abs(p - 0.5), kind="stable")[:int(share * len(pool))]
                chosen = order[np.maximum(p[order], 1 - p[order]) >= sure]
                labels[1 - i][pool[chosen]] = p[chosen] > 0.5
    calibration = held & ~np.isnan(y)
    odds = _views(*weights, x[calibration], z[calibration])
    return QualityModel(*weights, fit_logistic(odds, y[calibration], ridge=0.01))


def _with_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views of a batch with the columns text, source, lang and n_chars after the first."""
    x = np.array([content_features(t.as_py()) for t in batch.column(1)], float)
    z = np.array([metadata_features(*m) for m in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))], float)
    return x, z


def train(documents: DataFrame, labels: DataFrame, per_label: int = 10_000, unlabelled: int = 10_000) -> QualityModel:
    """Learn ``quality`` (0 or 1) from about ``per_label`` documents of each, and as many ``unlabelled`` ones as given."""
    given = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    marked = documents.select("doc_id").join(given, "doc_id", "left").withColumn("kind", F.coalesce("quality", F.lit(-1)))
    chosen = (
        labelled_sample(marked.where("kind >= 0"), "kind", per_label)
        .unionByName(labelled_sample(marked.where("kind < 0"), "kind", unlabelled))
    )
    sample = documents.select("doc_id", "text", *METADATA).join(F.broadcast(chosen), "doc_id")  # a bounded number of rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, z = _with_features(batch)
            yield pa.record_batch([batch.column(0), pa.array(x.tolist(), pa.list_(pa.float64())),
                                   pa.array(z.tolist(), pa.list_(pa.float64()))], ["kind", "x", "z"])

    rows = stored(sample.select("kind", "text", *METADATA).mapInArrow(run, "kind int, x array<double>, z array<double>"),
                  "quality-sample").orderBy("kind", F.hash("x", "z")).toPandas()
    kinds = rows["kind"].to_numpy(float)
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(content_features("")))
    z = np.array(rows["z"].tolist(), float).reshape(len(rows), len(metadata_features(None, None, None)))
    return co_train(x, z, np.where(kinds < 0, np.nan, kinds), np.arange(len(rows)) % 4 == 0)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast((model.content, model.metadata, model.combined))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = QualityModel(*shared.value)
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column(0), pa.array(own.score(*_with_features(batch)))], ["doc_id", "score"])

    columns = documents.select(F.col("doc_id").cast("long"), "text", *METADATA)
    return columns.mapInArrow(run, "doc_id bigint, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document and say whether it is worth keeping."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score(documents, model).withColumn("keep", F.col("score") >= 0.5)
