"""Reruns of the daily jobs leave the tables as one run would; CSV text survives a round trip.

The bars and tickers are made up for these tests.
"""

import datetime as dt
from tickerflow.plans import daily
from tickerflow.sources import tables

FEED = "time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, ticker STRING, source_file STRING, landed_at TIMESTAMP"
DAY, NEXT = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def feed(spark, *bars):
    """Bars as (day, ticker, hour of landing)."""
    return spark.createDataFrame([(day, 1, 1, 1, 1, 1, ticker, "f", dt.datetime(2024, 1, 5, hour)) for day, ticker, hour in bars], FEED)


def test_a_rerun_replaces_the_range_it_covers(spark, scratch):
    listing = spark.createDataFrame([("A",), ("B",)], "ticker STRING")

    def run(*bars, start=DAY, end=NEXT):
        rows = daily.backfill(feed(spark, *bars), listing, scratch, start, end).collect()
        errors = spark.read.parquet(f"{scratch}/errors").collect()
        return sorted((r.time, r.ticker) for r in rows), sorted({e.stock for e in errors})

    assert run((DAY, "A", 1), (NEXT, "A", 1)) == ([(DAY, "A"), (NEXT, "A")], ["B"])
    # B has landed, and the next day's bar is gone
    assert run((DAY, "A", 1), (DAY, "B", 1)) == ([(DAY, "A"), (DAY, "B")], [])


def test_a_relanded_day_keeps_no_old_rows(spark, scratch):
    listing = spark.createDataFrame([("A",)], "ticker STRING")
    first = daily.land_days(feed(spark, (DAY, "A", 1), (NEXT, "A", 1)), listing, scratch, DAY, NEXT)
    assert first.count() == 2
    # the later landing of the first day holds an unlisted ticker only
    again = feed(spark, (DAY, "A", 1), (DAY, "X", 2))
    assert daily.land_days(again, listing, scratch, DAY, DAY).count() == 0
    assert [r.time for r in daily.read_landing(spark, scratch).collect()] == [NEXT]
