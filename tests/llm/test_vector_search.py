"""Exact top-k search against brute force on made-up vectors."""

import math
import random

import pytest

from tickerflow.llm.vector_search import nearest_embeddings, top_k

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING, rank INT"


def brute(rows, k, is_query=lambda i: i % 100 == 0):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in usable.items():
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(df):
    return {(r.query_id, r["rank"], r.vec_id, r.score) for r in df.collect()}


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


@pytest.mark.parametrize("block", [3, 4096])
def test_matches_brute_force(spark, block):
    rng = random.Random(4)
    rows = [(i, [float(round(rng.gauss(0, 0.2) * 64) / 64) for _ in range(9)]) for i in range(900)]
    copies = [(i, rows[7][1]) for i in range(2000, 2300)]  # many ties
    odd = [(100_000, None), (100_100, [1.0, None]), (100_200, [float("nan")] * 9), (None, [1.0] * 9),
           (100_300, [float("inf")] + [0.0] * 8), (100_400, []), (100_500, [0.5, -0.5])]
    rows += copies + odd
    assert found(top_k(frame(spark, rows), "vec_id % 100 = 0", query_block=block)) == brute(rows, 10)


def test_few_rows_and_large_components(spark):
    rows = [(0, [1e5, 3.0]), (1, [1.1e5, 0.001]), (2, [-1e5, 5.0])]
    assert found(top_k(frame(spark, rows), "vec_id % 100 = 0")) == brute(rows, 10)
    assert found(top_k(frame(spark, rows[:1]), "vec_id % 100 = 0")) == set()
    assert found(top_k(frame(spark, rows).limit(0), "vec_id % 100 = 0")) == set()


def test_given_table(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()]
    assert found(nearest_embeddings(spark, f"{data_dir}/odd")) == brute(rows, 10)
