"""Periodic runs against brute force on made-up texts."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tickerflow.llm import periodic_runs
from tickerflow.llm.periodic_runs import find_runs, run_digests


def brute(words, least_words=6, least_periods=4):
    found = []
    for q in range(1, len(words) // least_periods + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start:end + q]
            if end > start and len(run) >= max(least_words, least_periods * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Words of a small vocabulary with repeated stretches, some inside each other."""
    words = []
    while len(words) < rng.randrange(1, 120):
        part = [rng.choice("abcd") for _ in range(rng.randrange(1, 9))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9])
        if rng.random() < 0.2:
            words = words * rng.choice([2, 4])
    return words[:250]


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (7, 3)])
def test_finds_all_runs(least):
    rng = random.Random(5)
    for _ in range(150):
        words = made_up(rng)
        codes = np.unique(words, return_inverse=True)[1]
        assert [tuple(r) for r in find_runs(codes, *least).tolist()] == brute(words, *least), words


def expected(doc_id, text):
    words = (text or "").encode().split()
    runs = brute(words)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    return (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
            sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest())


def test_whole_table(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK", 300)
    rng = random.Random(6)
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(made_up(rng)), "x") for i in range(60)]
    rows += [(100, None, "x"), (101, "", "x"), (102, " \n", "x"), (103, "no " * 5, "x"), (104, "né e " * 7, "x"),
             (None, "a b " * 9, "x"), rows[3], rows[3]]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, runs STRING")
    assert sorted(map(tuple, run_digests(df).collect()), key=str) == sorted((expected(i, t) for i, t, _ in rows), key=str)
    assert run_digests(df.limit(0)).count() == 0


def test_long_repeats_stay_fast():
    words = np.r_[np.zeros(100_000, int), np.arange(1000), np.tile(np.arange(700), 150)]
    assert find_runs(words).tolist() == [[0, 100_001, 1], [101_000, 105_000, 700]]
