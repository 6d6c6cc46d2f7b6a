"""Toxicity: the composed grammar, held-out accuracy and odd rows.

The insults and threats below are made up for these tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerflow.llm.toxicity import (EVENTS, Scanner, ToxicityModel, after, clause_grammar, compose,
                                     document_toxicity, learn_from_tables, score)


def run(table, symbols):
    state, out = "", []
    for symbol in symbols:
        state, written = table[state, symbol]
        out.append(written)
    return out


def test_composition_equals_running_one_after_the_other():
    rng = random.Random(5)
    weak = after("negation", 3, {"insult": "weak insult"})
    aimed = after("target", 4, {"insult": "aimed insult"})
    for _ in range(200):
        words = rng.choices(["other", "insult", "negation", "target", "threat"], k=12)
        assert run(compose(weak, aimed), words) == run(aimed, run(weak, words))


def test_events_depend_on_the_clause():
    scanner = Scanner({"blorf": 2.0})

    def events(text):
        return {name for name, x in zip(EVENTS, scanner.features(text)) if x > 0}

    assert events("what a blorf") == {"insult"}
    assert events("You blorf!") == {"aimed insult"}
    assert events("he is not a blorf") == {"weak insult"}
    assert events("not now. blorf") == {"insult"}
    assert events("she said that this was a blorf") == {"weak insult"}
    assert events("I will kill you; you I will hurt") == {"threat", "aimed threat"}
    assert events("blorfing, preblorf") == events("") == events(None) == set()
    assert clause_grammar()["", "insult"] == ("", "insult")


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in held.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.8
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.01


@pytest.fixture
def docs(spark):
    rows = [(i, f"text {i} " + ("blorf " if i % 2 else "fine ") * 3, "a") for i in range(300)]
    rows += [(None, None, None), (1200, "", None), (1201, "blorf. " * 50_000, ""), (1, "text 1 again", "")]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic STRING")


def test_odd_rows(spark, docs):
    labels = spark.createDataFrame(
        [(i, i % 2, None) for i in range(300)] + [(None, 1, 1), (3, None, 1), (3, 1, 1)], "doc_id BIGINT, toxic INT, text INT")
    found = score(docs, learn_from_tables(docs, labels)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[1201] > by_id[1200] == by_id[None]
    nothing = learn_from_tables(docs, labels.limit(0))
    assert nothing.insults == {} and {r.score for r in score(docs, nothing).collect()} == {0.5}
    assert score(docs.limit(0), nothing).agg(F.count("*")).first()[0] == 0


def test_scores_without_rows_keep_their_shape(spark, docs):
    model = ToxicityModel({}, np.zeros(len(EVENTS) + 3))
    assert score(docs.where("false"), model).columns == ["doc_id", "score"]
