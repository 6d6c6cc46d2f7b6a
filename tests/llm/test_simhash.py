"""SimHash components against brute force over made-up texts and fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from tickerflow.llm.components import connected_components
from tickerflow.llm.simhash import block_links, fingerprint, fingerprint_links, near_duplicates


def parts(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


def brute(prints, radius=3):
    return parts(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= radius])


def made_up_prints(rng, n):
    prints = [rng.getrandbits(64) for _ in range(n)]
    for i in range(n // 2, n):
        prints[i] = prints[rng.randrange(i)]
        for _ in range(rng.randrange(5)):
            prints[i] ^= 1 << rng.randrange(64)
    return prints


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_each_bit():
    for text in ("", None, "one", "One TWO", "a b c", "a b c d", "Été été\tx\x0by z " * 50, "w " * 70_000):
        assert fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3, 4, 7])
def test_bit_sliced_links_match_brute_force(radius):
    prints = made_up_prints(random.Random(radius), 300)
    high, low = block_links(np.array(prints, np.uint64), radius)
    assert parts(300, zip(high.tolist(), low.tolist())) == brute(prints, radius)


@pytest.mark.parametrize("crowded", [5, 4096])
def test_links_over_buckets_match_brute_force(spark, crowded):
    prints = sorted(set(made_up_prints(random.Random(9), 400)))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    df = spark.createDataFrame(rows, "node BIGINT, print BIGINT")
    links = [(r.a, r.b) for r in fingerprint_links(df, crowded=crowded).collect()]
    assert parts(len(prints), links) == brute(prints)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (100, 101)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x BIGINT, y BIGINT")).collect()))
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}


def test_near_duplicates(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    texts = ["A b c d", "a B c d", None, "", long, long + " end", "other words here", " \n", "a b c d"]
    rows = [(i + 10, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a b c d", None, None), (None, "no id", None, None)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, fingerprint STRING, component_id INT")
    found = near_duplicates(df).collect()
    by_id = {r.doc_id: r.component_id for r in found if r.doc_id}
    assert by_id == {10: 10, 11: 10, 12: 12, 13: 12, 14: 14, 15: 14, 16: 16, 17: 12, 18: 10}
    assert sorted((r.component_id or 0) for r in found if r.doc_id is None) == [0, 10]
    assert {r.fingerprint for r in found if r.doc_id == 12} == {"0" * 16}
    assert {r.doc_id: r.fingerprint for r in found}[10] == f"{slow_fingerprint('a b c d'):016x}"
    assert near_duplicates(df.limit(0)).count() == 0
