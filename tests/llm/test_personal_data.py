"""Personal data: base rules against plain patterns, added spans and redaction.

All addresses and numbers below are made up for these tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from tickerflow.llm.personal_data import (KINDS, SpanModel, base_spans, document_personal_data, example_counts, examples,
                                          find_personal_data, find_spans, passes_luhn, redact, redact_text, train)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return spans


def test_base_rules_equal_their_patterns():
    rng = random.Random(1)
    pieces = ["a", "é", "@", ".", "b.c", " ", "-", "+", "1", "42", "255", "256", "0001", "(", ")", "_", "4111111111111111", "x@y.z", "9.9.9.9"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_are_read_once():
    for text in ("a" * 400_000 + "@", "1" * 400_000, "1." * 200_000, "+" * 400_000, "1 " * 200_000, "@" * 200_000):
        base_spans(text)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        number = "".join(rng.choices("0123456789", k=15))
        card = next(number + d for d in "0123456789" if passes_luhn(number + d))
        phone = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        rows.append((i, rng.choice([f"card {card} ok", f"call +1 {phone} now", f"order {rng.randrange(10**7)} 1", f"v {i}.2.3.4 x"]), "s"))
    rows += [(900, "call 1 (212) 555-1234 now", ""), (None, None, None), (901, "", ""), (901, "a@b.c " * 30_000, None)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, spans STRING")


def test_added_spans_resemble_certain_ones(docs):
    model = train(docs.where("text IS NOT NULL"))
    assert find_spans("call 1 (212) 555-1234 now", model) == ([], [("phone", 5, 21)])
    assert find_spans("order 1234567 1", model) == ([], [])
    found = find_personal_data(docs, model).collect()
    assert len(found) == docs.count()
    for row in found:
        assert set(row.base) <= set(row.spans)


def test_every_number_of_a_list_is_added(docs):
    model = train(docs.where("text IS NOT NULL"))
    for kind, cue, numbers in [("card", "card", ["4111111111111111", "5500000000000004", "4012888888881881"]),
                               ("phone", "call", ["1 (212) 555-1234", "1 (313) 555-9876", "1 (414) 555-1111"])]:
        text = f"{cue} {' '.join(numbers)} now"
        assert find_spans(text, model) == ([], [(kind, text.index(n), text.index(n) + len(n)) for n in numbers])


@pytest.mark.parametrize("share", [0.02, 0.1, 0.5, 0.9])
def test_common_misses_are_added_too(spark, share):
    rng = random.Random(7)
    rows, missed = [], []
    for i in range(1500):
        phone = f"1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        bare = rng.random() < share
        text = rng.choice([f"call {'' if bare else '+'}{phone} now", f"word {'' if bare else '+'}{phone}"])
        rows += [(text,), (f"order {rng.randrange(10**9)} paid 2024-01-{i % 28 + 1:02d}",), (f"version {i}.{i % 7}.0.{i % 300}",)]
        if bare:
            missed.append((text, phone))
    df = spark.createDataFrame(rows, "text STRING")
    model = train(df)
    for text, phone in missed:
        assert find_spans(text, model) == ([], [("phone", text.index(phone), text.index(phone) + len(phone))])
    assert not any(find_spans(t, model)[1] for (t,) in rows if t.startswith(("order", "version")) and not base_spans(t))
    again = train(df.repartition(7))
    assert [again.thresholds, *(a.tolist() for t in again.trees for a in t)] == [model.thresholds, *(a.tolist() for t in model.trees for a in t)]


def test_every_text_is_learned_from(spark):
    rows = spark.range(30_000).selectExpr("concat('order ', 1000000 + id, ' paid') AS text")
    once = spark.createDataFrame([("call +1 (212) 555-1234 now",), ("call +1 (212) 555-1234 now",)], "text STRING")
    counts = example_counts(rows.unionByName(once)).groupBy("certain").agg(F.sum("n")).collect()
    own = sum(sure for _, sure, _ in examples("call +1 (212) 555-1234 now"))
    assert own and dict(map(tuple, counts))[1.0] == own
    assert dict(map(tuple, counts))[0.0] >= 30_000


def test_redaction(docs):
    assert redact_text("x a@b.co, +1 234 567 8901.", base_spans("x a@b.co, +1 234 567 8901.")) == "x [EMAIL], [PHONE]."
    assert redact_text("abcdef", [("ip", 1, 3), ("card", 2, 5)]) == "a[IP]f"
    out = redact(docs, SpanModel())
    assert out.columns == docs.columns and out.count() == docs.count()
    assert not [r for r in out.collect() if r.text and base_spans(r.text)]


def test_nothing_to_learn_from(docs):
    assert train(docs.limit(0)) == SpanModel()


def test_given_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = document_personal_data(spark, root).collect()
    assert len(found) == len(texts) and sum(r.n_email for r in found)
    for r in found:
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in plain_spans(texts[r.doc_id])) for k in KINDS]
