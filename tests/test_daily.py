"""The daily jobs as a whole, on made-up feeds, boards and uploads."""

import base64
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.helpers import d, rows_of
from tickerflow.functions.prices import deviation
from tickerflow.operators import market, quality
from tickerflow.plans import daily
from tickerflow.sources import streams
from tickerflow.streaming import board
from tickerflow.streaming.runner import drain

FEED = "time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, ticker STRING, source_file STRING, landed_at TIMESTAMP"


def feed(spark, rows):
    """Landed rows from (ticker, day, close, hours after the day began)."""
    return spark.createDataFrame([(d(day), c, c, c, c, 1, t, "f", dt.datetime.fromisoformat(day) + dt.timedelta(hours=h))
                                  for t, day, c, h in rows], FEED)


def tickers(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "ticker STRING")


def test_running_a_day_again_replaces_what_it_gave(spark, scratch):
    first = [("A", "2024-01-01", 100, 10), ("A", "2024-01-02", 101, 10), ("B", "2024-01-01", 50, 10), ("X", "2024-01-02", 9, 10)]
    listing = tickers(spark, "A", "B", "C")

    def run(rows, day):
        result = {(r.ticker, r.close, r.date) for r in daily.refresh(feed(spark, rows), listing, d(day), scratch).collect()}
        stored = rows_of(daily.read_history(spark, f"{scratch}/history"), "ticker", "time", "close")
        errors = spark.read.parquet(f"{scratch}/errors").collect()
        copy = spark.read.option("header", True).csv(f"{scratch}/screen_csv").count()
        assert copy == len(result)
        return result, stored, sorted((r.stock, r.error) for r in errors)

    run(first, "2024-01-01")
    for _ in range(2):
        result, stored, errors = run(first, "2024-01-02")
        assert result == {("A", 101, "2024-01-02")}
        assert stored == {("A", d("2024-01-01"), 100), ("B", d("2024-01-01"), 50), ("A", d("2024-01-02"), 101)}
        assert errors == [("B", "no data"), ("C", "no data"), ("C", "no data")]
    revised = [*first, ("A", "2024-01-02", 102, 20), ("B", "2024-01-02", 51, 20)]
    result, stored, errors = run(revised, "2024-01-02")
    assert result == {("A", 102, "2024-01-02"), ("B", 51, "2024-01-02")}
    assert len(stored) == 4 and errors == [("C", "no data"), ("C", "no data")]


def test_extract_and_errors_of_one_day(spark):
    rows = feed(spark, [("A", "2024-01-02", 5, 1), ("B", "2024-01-02", None, 1), ("C", "2024-01-03", 7, 1)])
    assert rows_of(quality.daily_extract(rows, "2024-01-02"), "ticker", "close") == {("A", 5), ("B", None)}
    errors = quality.ingest_errors(rows, tickers(spark, "A", "B", "C", "D"), "2024-01-01", "2024-01-02")
    assert rows_of(errors, "stock", "error") == {("B", "incomplete bar"), ("C", "no data"), ("D", "no data")}


def test_deviation(spark):
    df = spark.createDataFrame([(1, 105.0, 100), (2, 90.0, 100), (3, 5.0, 0), (4, None, 7), (5, 7.0, None)], "i INT, ma DOUBLE, prev BIGINT")
    assert rows_of(df.select("i", deviation(F.col("ma"), F.col("prev")).alias("x")), "i", "x") == {(1, 0.05), (2, 0.1), (3, None), (4, None), (5, None)}


def poll(poll_id, ticker, price):
    return poll_id, dt.datetime(2024, 4, 1, 3, poll_id), ticker, price, 100, 110, 90, 5


def test_board_streams_publish_each_quote_once_over_restarts(spark, scratch):
    source, watch = f"{scratch}/board", spark.createDataFrame([("A", 100), ("B", 100)], "ticker STRING, expected_price BIGINT")

    def run(*rows):
        spark.createDataFrame(rows, streams.BOARD_SCHEMA).write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds nothing new
            stream = streams.parquet_stream(spark, source, streams.BOARD_SCHEMA)
            drain(board.publish_quotes(stream, watch, f"{scratch}/published", f"{scratch}/_publish"))
            drain(board.monitor_quotes(stream, watch, *(f"{scratch}/{n}" for n in ("quotes", "topic", "outbox", "_monitor"))))
        messages = [sorted((r.poll_id, *json.loads(base64.b64decode(r.data)).values()) for r in spark.read.parquet(f"{scratch}/{n}").collect())
                    for n in ("published", "topic")]
        assert messages[0] == messages[1]
        assert rows_of(spark.read.parquet(f"{scratch}/quotes"), "poll_id", "ticker", "price") == {m[:3] for m in messages[0]}
        return messages[0], rows_of(spark.read.parquet(f"{scratch}/outbox"), "poll_id", "message")

    sent, alerts = run(poll(1, "A", 90), poll(1, "X", 1))
    assert (sent, alerts) == ([(1, "A", 90, "2024-04-01 10:01:00")], {(1, "A is now dropping 10.00%!")})
    sent, alerts = run(poll(2, "A", 95), poll(2, "B", 50))
    assert [m[:3] for m in sent] == [(1, "A", 90), (2, "A", 95), (2, "B", 50)] and {a[0] for a in alerts} == {1, 2}


def test_dashboard(spark):
    history = feed(spark, [("A", "2023-01-01", 1, 1), ("A", "2023-10-03", 80, 1), ("A", "2024-01-01", 100, 1), ("B", "2024-01-01", None, 1), ("C", "2024-01-01", 5, 1)])
    quotes = spark.createDataFrame([("A", dt.datetime(2024, 1, 2, 10), 90, 1), ("b", dt.datetime(2024, 1, 2, 10), 90, 2)], "ticker STRING, time TIMESTAMP_NTZ, price BIGINT, message_id BIGINT")
    watch = spark.createDataFrame([("A", 100), ("B", 7)], "ticker STRING, expected_price BIGINT")
    table = market.ticker_dashboard(tickers(spark, "A", "B", "N"), history, tickers(spark, "A", "A"), quotes, watch)
    assert {tuple(r) for r in table.collect()} == {
        ("A", d("2024-01-01"), 100, 25.0, True, dt.datetime(2024, 1, 2, 10), 90, 100, 10.0),
        ("B", d("2024-01-01"), None, None, False, None, None, 7, None), ("N", None, None, None, False, None, None, None, None)}
