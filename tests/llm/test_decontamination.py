"""Winnowed contamination against a direct search, on made-up and on given texts."""

import hashlib
import random
import re

import pytest

from tickerflow.llm.decontamination import contamination, document_contamination

PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return PATTERN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (key := tuple(w[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[key]
        out[doc] = (len(w), len(hit), sorted(x for x in found if x is not None))
    return out


def made_up(rng):
    items = [(i, " ".join(rng.choices("abcdefgh", k=rng.choice([12, 25])))) for i in range(30)]
    items += [(40, "Solo"), (41, "two, words!"), (42, "x1 x2 x3 x4 x5 x6 x7"), (43, None), (44, " .. "), (None, "no id at all"),
              (45, items[0][1]), (1, items[1][1])]
    docs = []
    for i in range(60):
        w = rng.choices("abcdefgh", k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            source = words(rng.choice(items)[1])
            at = rng.randrange(len(w) + 1)
            w[at:at] = source[rng.randrange(3):]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w).upper()))
    return docs + [(100, None), (101, ""), (102, "É é solo É"), (103, "a b c d e f g h " * 9000)], items


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_matches_a_direct_search(spark, most_broadcast):
    docs, items = made_up(random.Random(3))
    d = spark.createDataFrame([(i, t, "x", None) for i, t in docs], "doc_id BIGINT, text STRING, size STRING, hash INT")
    b = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id BIGINT, text STRING, doc_id INT")
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in contamination(d, b, most_broadcast).collect()}
    assert found == direct(docs, items)


def test_given_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    expected = direct(docs, items)
    found = document_contamination(spark, root).collect()
    assert len(found) == len(docs) and any(r.contaminated for r in found)
    for r in found:
        n_words, n_hit, ids = expected[r.doc_id]
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, n_hit, len(ids), digest, n_hit > 0)


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_tables(spark, empty):
    d = spark.createDataFrame([(1, "a b"), (None, "a b"), (1, "a b")], "doc_id BIGINT, text STRING")
    b = spark.createDataFrame([(1, "a b")], "item_id BIGINT, text STRING")
    found = contamination(d.limit(0) if empty == "documents" else d, b.limit(0) if empty == "benchmark" else b).collect()
    assert [(r.n_words, r.n_hit) for r in found] == ([] if empty == "documents" else [(2, 0)] * 3)


def test_no_python_in_the_plan(spark, data_dir):
    plan = document_contamination(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
