"""Quality rules against plain Python on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickerflow.llm.quality_rules import character_counts, divergence, judge

SMALL = "the of and to in a is it that for on with as at by".split()


def base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside), failed)


def prose(rng, n):
    """Invented sentences in which every other word is a common one."""
    words = [rng.choice(SMALL) if i % 2 else "".join(rng.choices("etaoinshrdlé", k=rng.randrange(3, 9))) for i in range(n)]
    return " ".join(w + "." * (i % 11 == 10) for i, w in enumerate(words))


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(60, 300)) for _ in range(250)]
    odd = [None, "", " \n\t", "one", "a b", "x y z x y z", "né né né né", "a b c\n\na b c\n a b c\n", "a b c " * 30, "\x0bword\x0cword\r\n" * 3,
           prose(rng, 200).upper(), re.sub(r"(\w)\b", r"\1$$%", prose(rng, 200)), " ".join("".join(rng.choices("etaoin", k=7)) for _ in range(200)),
           "a b c d " + prose(rng, 80)]
    rows = [(i, t, "en" if i % 5 else None, 7) for i, t in enumerate([*texts, *odd])] + [(None, texts[0], "xx", 7), (0, texts[0], None, 7)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, n_words INT")
    return rows, judge(df).collect(), len(texts)


def test_counts(judged):
    rows, found, _ = judged
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(((r.doc_id, *(r[c] for c in columns)) for r in found), key=str) == sorted(((i, *base(t)) for i, t, *_ in rows), key=str)


def test_keeps_prose_and_drops_what_is_unlike_it(judged):
    _, found, prose_count = judged
    kept = {r.doc_id for r in found if r.kept}
    assert all(i in kept for i in range(prose_count))
    assert not kept & {prose_count + i for i in range(13)}  # short, repeated, capitals, symbols, no small words
    assert prose_count + 13 in kept


def test_distance(spark):
    def plain(a, b):
        p, q = ([x / sum(v) for x in v] for v in (a, b))
        return math.sqrt(sum((x * math.log2(2 * x / (x + y)) if x else 0) + (y * math.log2(2 * y / (x + y)) if y else 0) for x, y in zip(p, q)) / 2)

    pairs = [([1, 2, 3], [1, 2, 3]), ([1, 0, 0], [0, 0, 5]), ([5, 1, 0], [2, 2, 9]), ([0, 0, 7], [0, 1, 7])]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i INT, a ARRAY<BIGINT>, b ARRAY<BIGINT>")
    found = df.select("i", divergence(F.col("a"), F.col("b")).alias("d")).orderBy("i").collect()
    assert [r.d for r in found] == pytest.approx([plain(a, b) for a, b in pairs], abs=1e-7)


def test_character_classes(spark):
    df = spark.createDataFrame([("abcXY12.,(%$éß",), ("",)], "t STRING")
    assert [list(r.c) for r in df.select(character_counts(F.col("t")).alias("c")).collect()] == [[3, 2, 2, 3, 2, 2], [0] * 6]


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id BIGINT, text STRING, lang STRING")).count() == 0
