"""Exact top-k inner-product search with a three-phase uniform threshold.

A vector's components are dealt into ``PARTS`` parts, and a score is the sum of the
part scores.

1. Every task lists, for each query, the best rows of each part score, with their
   full scores.  The k-th best full score of all lists is a safe cutoff.
2. The cutoffs are broadcast.  A row that reaches a cutoff has a part score of at
   least cutoff / PARTS, so tasks collect only rows with such an entry.
3. Collected rows get their remaining part scores; those that reach the cutoff are
   ranked.

Queries are worked off in blocks of bounded size, each against all rows; only a
block's vectors and cutoffs are ever on the driver or broadcast.  A task keeps at
most k rows a query, so copies that tie at the cutoff don't pile up.

Components become integers, floor(1024 * x), and sums are exact.  Defined cases:
rows without an id, and vectors that are null or hold a null or a component that
is not finite, take no part; shorter vectors count as padded with zeros; rows that
share a query's id are the query's own; ties go to the smaller id; part scores beyond
2**61 are held there, so that their sum fits a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored
from tickerflow.session import run_folder

SCALE = 1024
PARTS = 2
#: Scores that a task holds at a time.
SCORES = 1 << 21
LOWEST = -(1 << 63)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Scaled integer components as doubles, or as Python integers where doubles could round sums."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _scores(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products, held to the range of a long."""
    width = min(rows.shape[1], queries.shape[1])
    rows, queries = rows[:, :width], queries[:, :width]
    most = np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * max(width, 1)
    if most < 2.0**53:
        return (rows @ queries.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    if not rows.size or not queries.size:
        return np.zeros((len(rows), len(queries)), np.int64)
    return np.clip(exact(rows) @ exact(queries).T, LOWEST // 4, -LOWEST // 4).astype(np.int64)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best of each query from rows (query index, vec_id, score), without repeats."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    starts = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    place = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return found[place < k]


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, cutoffs: np.ndarray | None) -> DataFrame:
    """Each task's best rows of a query block: of the part lists, or, given cutoffs, of all rows."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, cutoffs))

    def entries(own: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows that any part's list contributes, with full scores."""
        ids, queries, cutoffs = shared.value
        parts = [_scores(rows[:, p::PARTS], queries[:, p::PARTS]) for p in range(PARTS)]
        mine = own[:, None] == ids
        if cutoffs is None:
            take = np.zeros(mine.shape, bool)
            for part in parts:
                part = np.where(mine, LOWEST, part)
                top = np.argpartition(-part.astype(float), min(k, len(rows)) - 1, axis=0)[:k]
                take[top, np.arange(len(ids))] = True
        else:
            take = np.logical_or.reduce([PARTS * part >= cutoffs for part in parts])
        row, query = np.nonzero(take & ~mine)
        total = sum(part[row, query] for part in parts)
        if cutoffs is not None:
            keep = total >= cutoffs[query]
            row, query, total = row[keep], query[keep], total[keep]
        return np.stack([query, own[row], total], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value[0]
        held = np.empty((0, 3), np.int64)
        step = max(1, SCORES // len(ids))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                vectors = pa.array(part.column(1).to_pylist(), part.column(1).type)  # offsets from zero
                held = _best(np.concatenate([held, entries(part.column(0).to_numpy(), _matrix(vectors))]), k)
        yield pa.record_batch([pa.array(ids[held[:, 0]]), pa.array(held[:, 1]), pa.array(held[:, 2])],
                              ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: str, k: int = 10, query_block: int = 4096) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best other rows.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on its columns.
    About ``query_block`` queries are held at a time.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    queries = stored(usable.where(is_query).select("vec_id", "embedding").dropDuplicates(["vec_id"]), "queries")
    usable = usable.select(F.col("vec_id").cast("long"), "embedding")
    blocks = -(-queries.count() // query_block)
    path = run_folder(spark, "top-k")
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, matrix = own["vec_id"].to_numpy().astype(np.int64), _matrix(own["embedding"].combine_chunks())
        listed = _ranked(_search(usable, ids, matrix, k, None), k).where(F.col("rank") == k).select("query_id", "score").toPandas()
        known = dict(zip(listed["query_id"], listed["score"]))
        cutoffs = np.array([known.get(i, LOWEST) for i in ids], np.int64)
        found = _ranked(_search(usable, ids, matrix, k, cutoffs), k)
        found.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id % 100 = 0")
