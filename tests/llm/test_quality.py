"""Quality: held-out accuracy, the exchange between views, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm.quality import co_train, score, train
from tickerflow.llm.training import fold


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train(documents, labels.where(fold("doc_id", 4) != 2))
    held = score(documents, model).join(labels.where(fold("doc_id", 4) == 2), "doc_id")
    right = held.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).collect()
    assert len(right) == 2 and all(share > 0.97 for _, share in right)


def test_views_teach_each_other():
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 2, 4000).astype(float)
    x, z = (truth[:, None] * 6 - 3 + rng.normal(0, 1, (4000, 2)) for _ in range(2))
    y = np.where(np.arange(4000) < 24, truth, np.nan)  # few labels
    held = np.arange(4000) % 4 == 0
    model = co_train(x, z, y, held)
    assert ((model.score(x, z) > 0.5) == truth).mean() > 0.99


def test_odd_rows(spark):
    rows = [(i, "fine words in a row here" if i % 2 else "### ### ### ###", "s", "en", 9, 1) for i in range(60)]
    rows += [(None, None, None, None, None, 1), (100, "", "s", None, -5, 1), (1, "word " * 200_000, None, "en", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, lang STRING, n_chars BIGINT, score INT")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None), (5, 1)], "doc_id BIGINT, quality INT")
    found = score(docs, train(docs, labels)).collect()
    by_id = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) and by_id[3] > 0.5 > by_id[2]
    nothing = train(docs, labels.limit(0))
    assert {r.score for r in score(docs, nothing).collect()} == {0.5}
    assert score(docs.limit(0), nothing).count() == 0
