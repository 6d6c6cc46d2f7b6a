"""Language identification: held-out accuracy and odd texts."""

import os

import pytest
from pyspark.sql import functions as F

from tickerflow.llm.language import document_languages, identify, ngram_buckets, predict, train

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, score STRING"

TEXTS = {"en": "the weather is fine and they went to the river with their friends",
         "de": "das wetter ist schön und sie gingen mit ihren freunden zum fluss"}


@pytest.fixture(scope="module")
def small(spark):
    rows = [(i, f"{t} {i}", k, "x") for i, (k, t) in enumerate(list(TEXTS.items()) * 5)]
    return spark.createDataFrame(rows + [(None, None, None, None), (90, "no label", None, ""), (91, None, "en", "")], SCHEMA)


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, root).join(truth, "doc_id")
    assert found.count() == truth.count()
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_odd_texts(spark, small):
    model = train(small)
    assert model.languages == ["de", "en"]
    for text in (None, "", " 12 !? \n", "́"):
        assert identify(text, model) == ("und", 0.0)
    long = " ".join([TEXTS["de"]] * 20_000)
    assert identify(long, model)[0] == "de" and 0.5 <= identify(long, model)[1] <= 1
    found = predict(small, model).collect()
    assert len(found) == small.count() and {r.lang_pred for r in found if r.doc_id is None} == {"und"}


def test_nothing_to_learn_from(spark, small):
    model = train(small.limit(0))
    assert identify("some text", model) == ("und", 0.0)
    assert predict(small.limit(0), model).count() == 0


def test_ngrams_ignore_case_and_what_is_between_letters():
    assert ngram_buckets("Ab  cd").tolist() == ngram_buckets("aB-1-Cd").tolist()
