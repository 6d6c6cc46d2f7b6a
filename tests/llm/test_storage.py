"""Storing tables, and filtering whole rows by id."""

import time

import pytest

from tickerflow.llm.storage import FREE_SHUFFLES, stored, without


@pytest.mark.parametrize("most", [0, 100])
def test_keeps_rows_as_they_are(spark, most):
    rows = [(1, "a", 5), (2, "b", 6), (2, "c", 7), (None, "d", 8)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, `a.b` STRING, `x y` INT")
    out = without(docs, spark.createDataFrame([(2,), (9,), (2,)], "id BIGINT"), most)
    assert out.columns == docs.columns and sorted(map(tuple, out.collect()), key=str) == [rows[0], rows[3]]


def test_shuffle_files_are_freed_once_stored(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(FREE_SHUFFLES, None)
    numbers = stored(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.monotonic() + 5
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(FREE_SHUFFLES, None) == setting and numbers.count() == 1000
