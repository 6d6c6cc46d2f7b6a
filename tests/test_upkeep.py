"""The kept screen equals screening everything landed so far, landing by landing."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import d, rows_of
from tickerflow.operators import screens
from tickerflow.operators.feed import current_bars
from tickerflow.plans.screening import stability_screen
from tickerflow.plans.upkeep import incremental_screen, read_changes, read_screen, update_screen

FEED = "ticker STRING, time DATE, close BIGINT, landed_at TIMESTAMP"
ROW = ["ticker", "date", "close", "ma5"]


def _landed(i):
    return dt.datetime(2024, 1, 1, 9) + dt.timedelta(hours=i)


def _made_up_feed(spark, landings=14):
    """Seeded prices: a long first landing, then new, late, revised, repeated and missing closes."""
    rng, rows = random.Random(3), []
    for ticker in (f"T{i:02d}" for i in range(24)):
        swing = rng.choice([10, 30, 45, 60])
        days = [d("2023-01-02") + dt.timedelta(i) for i in range(0, 260, 3)]
        rng.shuffle(days)
        for i in range(landings):
            for day in days[:60] if i == 0 else rng.sample(days, rng.randint(0, 4)):
                close = rng.choice([None, 0]) if rng.random() < 0.01 else 1000 + rng.randint(-swing, swing)
                rows += [(ticker, day, close, _landed(i))] * rng.randint(1, 2)
                if rng.random() < 0.1:
                    rows.append((ticker, day, 1000, _landed(i)))
    return spark.createDataFrame(rows, FEED)


def _screened_after_each(feed):
    """Screen everything landed up to each landing: every ticker and landing is a series of its own."""
    ends = feed.select(F.col("landed_at").alias("upto")).distinct()
    seen = feed.join(ends, F.col("landed_at") <= F.col("upto"))
    series = seen.select(F.struct("ticker", "upto").alias("ticker"), "time", "close", "landed_at")
    found = {}
    for r in screens.stability_screen(current_bars(series)).select("ticker.*", "date", "close", "ma5").collect():
        found.setdefault(r.upto, {})[r.ticker, r.date] = (r.close, r.ma5)
    return found


@pytest.fixture(scope="module")
def feed(spark):
    return _made_up_feed(spark).cache()


def _apply(changes):
    """The result after each landing, from the changes alone."""
    now, after = {}, {}
    for r in sorted(changes, key=lambda r: r.landed_at):
        key = (r.ticker, r.date)
        assert (key in now) == (r.change != "added")
        if r.change == "removed":
            assert (r.close, r.ma5) == (None, None)
            del now[key]
        else:
            assert now.get(key) != (r.close, r.ma5)
            now[key] = (r.close, r.ma5)
        after[r.landed_at] = dict(now)
    return after


@pytest.mark.parametrize("cuts", [[13], [0, 5, 6, 13]])
def test_changes_lead_from_each_result_to_the_next(spark, feed, scratch, cuts):
    listing = feed.select("ticker").distinct().where("ticker <> 'T00'")
    for cut in cuts:
        update_screen(feed.where(F.col("landed_at") <= F.lit(_landed(cut))), listing, f"{scratch}/screen")
    changes = read_changes(spark, f"{scratch}/screen").collect()
    assert {r.change for r in changes} == {"added", "changed", "removed"}
    expected = _screened_after_each(feed.join(listing, "ticker"))
    after = _apply(changes)
    for landed in map(_landed, range(14)):
        known = [at for at in after if at <= landed]
        assert (after[max(known)] if known else {}) == expected.get(landed, {}), landed
    assert rows_of(read_screen(spark, f"{scratch}/screen"), *ROW) == {(*k, *v) for k, v in expected[_landed(13)].items()}


def test_a_landing_taken_again_changes_nothing(spark, feed, scratch):
    listing, path = feed.select("ticker").distinct(), f"{scratch}/screen"
    first = feed.where(F.col("landed_at") <= F.lit(_landed(4)))
    update_screen(first, listing, path)
    before = rows_of(read_screen(spark, path), *ROW), read_changes(spark, path).count()
    update_screen(first, listing, path)
    update_screen(first.where(F.col("landed_at") == F.lit(_landed(4))), listing, path)
    assert (rows_of(read_screen(spark, path), *ROW), read_changes(spark, path).count()) == before


def test_an_unfinished_run_leaves_no_changes(spark, feed, scratch):
    listing, path = feed.select("ticker").distinct(), f"{scratch}/screen"
    update_screen(feed.where(F.col("landed_at") <= F.lit(_landed(2))), listing, path)
    count = read_changes(spark, path).count()
    spark.read.parquet(f"{path}/v=000000000000").write.parquet(f"{path}/v=000000000001")
    assert read_changes(spark, path).count() == count


def test_empty_feed(spark, scratch):
    empty = spark.createDataFrame([], FEED)
    update_screen(empty, empty.select("ticker"), f"{scratch}/screen")
    assert read_changes(spark, f"{scratch}/screen").count() == 0
    assert read_screen(spark, f"{scratch}/screen").count() == 0


def test_changes_add_up_to_the_full_screen(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    final = list(_apply(incremental_screen(spark, root).collect()).values())[-1]
    assert {(*k, *v) for k, v in final.items()} == rows_of(stability_screen(spark, root), *ROW)
