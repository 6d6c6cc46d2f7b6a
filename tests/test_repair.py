"""Holes of the history are filled from uploads, and nothing else changes."""

import datetime as dt
import json

from tests.helpers import bars, d, rows_of
from tickerflow.plans import daily
from tickerflow.sources.tables import BAR_COLUMNS

FILES = "file_id BIGINT, bucket STRING, file_name STRING, modified_at TIMESTAMP, content STRING"
HEAD = "time,open,high,low,close,volume,ticker\n"


def _upload(file_id, name, hour, content):
    return file_id, "market-landing", name, dt.datetime(2023, 2, 1, hour), content


def _made_up_uploads(spark):
    """Invented files: old and new versions of a bar, an over-budget file, and bars for days that are no hole."""
    rows = [{"time": "2023-01-04", "open": 7, "high": 7, "low": 7, "close": 7, "ticker": "AA"},
            {"time": "2023-01-03", "open": 9, "high": 9, "low": 9, "close": None, "ticker": "BB"}]
    return spark.createDataFrame([
        _upload(1, "a.csv", 1, HEAD + "2023-01-03,1,1,1,1,5,AA\n2023-01-02,99,99,99,99,9,AA\n"),
        _upload(2, "a.csv", 2, HEAD + "2023-01-03,2,2,2,2,,AA\n2023-01-03,2,2,2,3,,AA\n2023-01-03,4,4,4,4,4,aa\n"),
        _upload(3, "b.csv", 3, HEAD + "2023-01-03,8,8,8,8,8,AA\n" + "bad\n" * 51),
        _upload(4, "output.json", 4, json.dumps(rows)),
    ], FILES)


def test_holes_take_the_latest_complete_upload(spark, scratch):
    current = bars(spark, {"AA": [("01-02", 10), ("01-04", None), ("01-05", 12)],
                           "BB": [("01-02", 10), ("01-04", 11), ("01-05", 12)],
                           "CC": [("01-02", 1), ("01-03", 1), ("01-05", None)]})
    listing = spark.createDataFrame([("AA",), ("BB",)], "ticker STRING")
    daily.write_history(current.where("ticker <> 'CC'"), f"{scratch}/history")
    before = rows_of(daily.read_history(spark, f"{scratch}/history"), *BAR_COLUMNS)
    for _ in range(2):  # a rerun leaves what one run would
        got = daily.repair_history(current, listing, _made_up_uploads(spark), scratch)
        assert sorted(rows_of(got, "ticker", "time", "hole", "open", "close", "volume", "file_id"), key=str) == sorted([
            ("AA", d("2023-01-03"), "missing", 2, 3, None, 2),
            ("AA", d("2023-01-04"), "incomplete", 7, 7, None, 4),
            ("BB", d("2023-01-03"), "missing", None, None, None, None)], key=str)
        history = daily.read_history(spark, f"{scratch}/history")
        complete = {r for r in before if r[BAR_COLUMNS.index("close")] is not None}
        assert rows_of(history, *BAR_COLUMNS) == complete | {
            (d("2023-01-03"), 2, 2, 2, 3, None, "AA"), (d("2023-01-04"), 7, 7, 7, 7, None, "AA")}
        assert history.count() == len(before) + 1
        assert rows_of(spark.read.parquet(f"{scratch}/open_holes"), "ticker", "time") == {("BB", d("2023-01-03"))}


def test_no_holes_and_no_uploads(spark, scratch):
    current = bars(spark, {"AA": [("01-02", 10), ("01-03", 11)]})
    daily.write_history(current, f"{scratch}/history")
    empty = spark.createDataFrame([], FILES)
    assert daily.repair_history(current, current.select("ticker").distinct(), empty, scratch).count() == 0
    assert daily.read_history(spark, f"{scratch}/history").count() == 2


def test_each_hole_of_the_feed_once(spark, data_dir):
    holes = daily.repair_history_gaps(spark, f"{data_dir}/sf0.001")
    assert holes.count() == holes.select("ticker", "time").distinct().count() > 0
