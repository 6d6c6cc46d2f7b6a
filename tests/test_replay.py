"""Replays over many run dates equal the screens run date by date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import d
from tickerflow.operators import replay, screens, upkeep
from tickerflow.operators.feed import current_bars, listed
from tickerflow.plans.feed_jobs import outdated_screen_runs
from tickerflow.plans.screening import load_history
from tickerflow.sources import tables


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return load_history(spark, f"{data_dir}/sf0.001").cache()


def _sample_dates(history, n=6):
    days = sorted(r.time for r in history.select("time").distinct().collect())
    step = max(1, len(days) // n)
    return days[::step][:n] + [days[-1]]


def test_stability_replay_matches_each_run(history):
    dates = _sample_dates(history)
    got = replay.stability_screen_replay(history, dates[0], dates[-1]).cache()
    for run_date in dates:
        expected = {(r.ticker, r["count"]) for r in
                    screens.stability_screen(history.where(F.col("time") <= run_date)).groupBy("ticker").count().collect()}
        actual = {(r.ticker, r.bars) for r in got.where(F.col("run_date") == run_date).collect()}
        assert actual == expected, run_date


def test_growth_backtest_matches_each_as_of(history):
    dates = _sample_dates(history)
    got = replay.stable_growth_backtest(history).cache()
    assert got.count() > 0
    for as_of in dates:
        expected = {(r.ticker, round(r.growth, 9), round(r.ma_range, 9))
                    for r in screens.stable_growth(history, as_of).collect()}
        actual = {(r.ticker, round(r.growth, 9), round(r.ma_range, 9))
                  for r in got.where(F.col("as_of") == as_of).collect()}
        assert actual == expected, as_of


def test_turnover_matches_consecutive_runs(history):
    days = sorted(r.time for r in history.select("time").distinct().collect())
    picks = _sample_dates(history)
    got = replay.screen_turnover(history).cache()
    assert got.where(F.col("run_date") == days[0]).count() == 0
    changed = sorted({r.run_date for r in got.select("run_date").distinct().collect()})
    assert changed
    for run_date in sorted(set(picks[1:] + changed[:3] + changed[-2:])):
        before = days[days.index(run_date) - 1]
        now = {r.ticker for r in screens.stability_screen(history.where(F.col("time") <= run_date)).select("ticker").distinct().collect()}
        then = {r.ticker for r in screens.stability_screen(history.where(F.col("time") <= before)).select("ticker").distinct().collect()}
        expected = {(t, "entered") for t in now - then} | {(t, "left") for t in then - now}
        actual = {(r.ticker, r.change) for r in got.where(F.col("run_date") == run_date).collect()}
        assert actual == expected, run_date


def _landed(spark, rows):
    """A feed of listed tickers from (ticker, day, close, landing day and hour)."""
    return spark.createDataFrame([(t, d(day), close, dt.datetime.fromisoformat(landed)) for t, day, close, landed in rows],
                                 "ticker STRING, time DATE, close BIGINT, landed_at TIMESTAMP")


def _screen_rows(feed, run_date, landed_before=None):
    """The screen's rows per ticker for one run, computed on its own."""
    seen = feed.where(F.col("time") <= run_date)
    if landed_before is not None:
        seen = seen.where(F.col("landed_at") < F.lit(landed_before))
    found = {}
    for r in screens.stability_screen(current_bars(seen)).collect():
        found.setdefault(r.ticker, set()).add((r.close, r.date, r.ma5))
    return found


def test_outdated_runs_match_repeated_runs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    feed = listed(tables.read_table(spark, root, "daily_bars", ["ticker", "time", "close", "landed_at"]), tables.listing(spark, root)).cache()
    got = outdated_screen_runs(spark, root).cache()
    days = sorted({r.run_date for r in got.select("run_date").distinct().collect()})
    assert days
    every = sorted(r.time for r in feed.where("time >= '2023-07-01'").select("time").distinct().collect())
    for day in {*days[::max(1, len(days) // 4)], every[3], every[-1]}:
        then, now = _screen_rows(feed, day, day + dt.timedelta(days=1)), _screen_rows(feed, day)
        expected = {(t, len(then.get(t, ())), len(now.get(t, ()))) for t in {*then, *now} if then.get(t) != now.get(t)}
        assert {(r.ticker, r.bars_then, r.bars_now) for r in got.where(F.col("run_date") == day).collect()} == expected, day


def test_outdated_runs_by_hand(spark):
    days = [f"2024-01-{n:02d}" for n in range(1, 9)]
    calm = [("A", day, 100, f"{day} 10:00:00") for day in days]
    late = [("B", day, 100, f"{day} 10:00:00") for day in days if day != days[3]] + [("B", days[3], 100, f"{days[5]} 23:59:59")]
    revised = [("C", day, 100, f"{day} 10:00:00") for day in days] + [("C", days[6], 101, f"{days[7]} 00:00:00")]
    repeated = [("D", day, 100, f"{day} 10:00:00") for day in days] + [("D", days[2], 100, f"{days[7]} 10:00:00")]
    bars = replay.known_bars(_landed(spark, calm + late + revised + repeated)).cache()
    got = {tuple(r) for r in replay.outdated_screen_runs(bars, d(days[0])).collect()}
    # B's fourth day arrived two days later; C's seventh day was revised in the first second of the next day.
    assert got == {(d(days[3]), "B", 2, 3), (d(days[4]), "B", 3, 4), (d(days[6]), "C", 6, 6)}


def test_a_long_open_hole_costs_no_run_of_its_own(monkeypatch):
    judged, judge = [], upkeep._judge
    monkeypatch.setattr(upkeep, "_judge", lambda *args: judged.append(args) or judge(*args))
    days = range(19_000, 19_400)
    versions = [(day, day, 100, 1) for day in days if day != days[1]] + [(days[-1] + 1, days[1], 100, 1)]
    spans = replay.differing_runs(versions, replay.EPOCH + dt.timedelta(days[0]), 5, (1, 20), 90)
    assert sum((high - low).days for low, high, *_ in spans) == 399
    assert [s[2:] for s in spans] == [(n, n + 1) for n in range(399)]
    assert len(judged) < 3 * len(days)


def test_outcomes_match_a_plain_search(history):
    rows = [(r.ticker, r.time, r.close) for r in history.collect()]
    picks = {(r.as_of, r.ticker) for r in replay.stable_growth_backtest(history).collect()}
    series, expected = {}, {}
    for ticker, day, close in sorted(rows):
        series.setdefault(ticker, []).append((day, close))
    for ticker, bars in series.items():
        for day, close in bars:
            market, picked = expected.setdefault(day, ([], []))
            later = next((c for t, c in bars if t >= day + dt.timedelta(days=90)), None)
            if close and later is not None:
                market.append((later - close) / close)
                picked += market[-1:] * ((day, ticker) in picks)

    def mean(values):
        return round(sum(values) / len(values), 9) if values else None

    got = {r.as_of: (r.market, r.market_return and round(r.market_return, 9), r.picks, r.pick_return and round(r.pick_return, 9), r.rising_picks)
           for r in replay.screen_outcomes(history).collect()}
    assert got == {day: (len(m), mean(m), len(p), mean(p), sum(x > 0 for x in p)) for day, (m, p) in expected.items()}
    assert any(r[2] for r in got.values())


def test_backtest_bears_far_off_dates(spark):
    rows = [("A", "2024-01-01", 100), ("A", "2024-01-02", 101), ("A", "9999-12-31", 102), ("B", "2024-02-01", 5)]
    history = spark.createDataFrame([(t, d(day), c) for t, day, c in rows], "ticker STRING, time DATE, close BIGINT")
    got = {(str(r.as_of), r.ticker) for r in replay.stable_growth_backtest(history).collect()}
    assert got == {("2024-01-02", "A"), ("2024-02-01", "A")}
