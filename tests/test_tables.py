"""Versioned tables: replaced partitions, untouched partitions and replays."""

import datetime as dt

from tickerflow.sources.versioned import DateVersionedTable

SCHEMA = "ticker STRING, price BIGINT"


def rows(table, spark):
    return sorted((r.day, r.ticker, r.price) for r in table.read(spark, SCHEMA).collect())


def test_replace_touches_only_the_partitions_written(spark, scratch):
    table = DateVersionedTable(f"{scratch}/t")
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert rows(table, spark) == []
    table.replace_parts(spark.createDataFrame([("A", 1, d1), ("B", 2, d2)], SCHEMA + ", day DATE"), 0)
    table.replace_parts(spark.createDataFrame([("A", 5, d1)], SCHEMA + ", day DATE"), 1)
    assert rows(table, spark) == [(d1, "A", 5), (d2, "B", 2)]
    assert dict(table.current_parts(spark)) == {d1: 1, d2: 0}
    assert sorted(r.ticker for r in table.read(spark, SCHEMA, [d2]).collect()) == ["B"]


def test_a_replayed_version_changes_nothing(spark, scratch):
    table = DateVersionedTable(f"{scratch}/t")
    d1 = dt.date(2024, 1, 2)
    table.replace_parts(spark.createDataFrame([("A", 1, d1)], SCHEMA + ", day DATE"), 3)
    table.replace_parts(spark.createDataFrame([("A", 9, d1)], SCHEMA + ", day DATE"), 3)
    table.replace_parts(spark.createDataFrame([("A", 7, d1)], SCHEMA + ", day DATE"), 2)
    assert rows(table, spark) == [(d1, "A", 1)]


def test_month_partitions(spark, scratch):
    table = DateVersionedTable(f"{scratch}/t", column="month")
    m = dt.date(2024, 1, 1)
    table.replace_parts(spark.createDataFrame([("A", 1, m)], SCHEMA + ", month DATE"), 0, [m])
    assert [(r.month, r.ticker) for r in table.read(spark, SCHEMA).collect()] == [(m, "A")]


def test_current_bars_ignore_input_order(spark, data_dir):
    from pyspark.sql import functions as F

    from tickerflow.operators import feed as feed_ops
    from tickerflow.sources import tables

    feed = tables.feed(spark, f"{data_dir}/odd")
    expected = sorted(map(tuple, feed_ops.current_bars(feed).collect()), key=repr)
    for seed in (1, 2):
        shuffled = feed.repartition(5).orderBy(F.rand(seed))
        assert sorted(map(tuple, feed_ops.current_bars(shuffled).collect()), key=repr) == expected
