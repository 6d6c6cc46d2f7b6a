"""The coded stability screen and the documented stable-growth screen on hand-made histories."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import bars, d, rows_of
from tickerflow.operators import indicators, market, screens

CASES = {
    "ONE": [("01-02", 1000)],
    "RISE": [("01-02", 1000), ("01-03", 1010), ("01-04", 1020)],
    "FALL": [("01-02", 1000), ("01-03", 990), ("01-04", 980)],
    "OLDTHU": [("01-04", 1000), ("01-05", 1200), ("04-10", 1400)],
    "OLDFRI": [("01-05", 1000), ("01-06", 1200), ("04-10", 1400)],
    "OLDDOWN": [("01-04", 1000), ("01-05", 800), ("04-10", 600)],
    "RECENT": [("01-04", 1000), ("01-05", 1200), ("01-09", 1400)],
    "GAP": [("01-04", 1000), ("01-05", 1200), ("06-12", 1400)],
    "EDGE": [("01-04", 1000), ("01-05", 1100)],
    "EDGEOLD": [("01-04", 1000), ("01-05", 1100), ("04-10", 1200)],
    "DECIMAL": [("01-03", 1012), ("01-04", 1012), ("01-05", 1012), ("01-06", 1012), ("01-09", 1265),
                ("02-01", 1265), ("04-10", 1265)],
    "ZERO": [("01-04", 0), ("01-05", 1000)],
    "NULLC": [("01-02", 1000), ("01-03", None), ("01-04", 1000)],
}

EXPECTED = {
    ("RISE", "2023-01-03", 1005.0), ("RISE", "2023-01-04", 1010.0),
    ("FALL", "2023-01-03", 995.0), ("FALL", "2023-01-04", 990.0),
    ("OLDFRI", "2023-04-10", 1200.0),
    ("RECENT", "2023-01-09", 1200.0),
    ("GAP", "2023-06-12", 1200.0),
    ("EDGE", "2023-01-05", 1050.0),
    ("NULLC", "2023-01-03", 1000.0),
}


@pytest.fixture(scope="module")
def history(spark):
    return bars(spark, CASES)


def test_stability_screen_cases(history):
    got = rows_of(screens.stability_screen(history), "ticker", "date", "ma5")
    assert got == EXPECTED


def test_null_close_is_returned(history):
    rows = screens.stability_screen(history).where("ticker = 'NULLC'").collect()
    assert [(r.close, r.date) for r in rows] == [(None, "2023-01-03")]


def test_excluded_tickers(history):
    assert rows_of(screens.excluded_tickers(history), "ticker") == {
        ("OLDTHU",), ("OLDDOWN",), ("EDGEOLD",), ("DECIMAL",)}


def test_exact_band_is_decided_exactly(history):
    # 1062.6 >= 1.05 * 1012 holds exactly although the double product exceeds it.
    breaches = screens.band_breaches(history).where("ticker = 'DECIMAL'")
    assert (d("2023-01-09"), "up") in rows_of(breaches, "time", "direction")


def test_zero_previous_close_breaches_up_and_is_never_in_band(history):
    assert rows_of(screens.band_breaches(history).where("ticker = 'ZERO'"), "time", "direction") == {
        (d("2023-01-05"), "up")}
    assert screens.stability_screen(history).where("ticker = 'ZERO'").count() == 0


def test_golden_moving_average(spark):
    closes = [("05-30", 13600), ("05-31", 12600), ("06-01", 11600), ("06-02", 12100), ("06-05", 12300),
              ("06-06", 12300), ("06-07", 12100), ("06-08", 11700), ("06-09", 11900), ("06-12", 11900)]
    expected = [13600.0, 13100.0, 12600.0, 12475.0, 12440.0, 12180.0, 12080.0, 12100.0, 12060.0, 11980.0]
    got = indicators.moving_average(bars(spark, {"ABW": closes})).orderBy("time").collect()
    assert [r.ma for r in got] == expected
    in_q1 = rows_of(screens.stability_screen(bars(spark, {"ABW": closes})), "date")
    assert in_q1 == {(f"2023-{m}",) for m in ["05-31", "06-01", "06-05", "06-06", "06-07", "06-08",
                                               "06-09", "06-12"]}


def test_moving_average_counts_non_null_closes(spark):
    hist = bars(spark, {"N": [("01-02", None), ("01-03", 10), ("01-04", None)]})
    got = indicators.moving_average(hist, n=2).orderBy("time").collect()
    assert [(r.ma, r.closes_used) for r in got] == [(None, 0), (10.0, 1), (10.0, 1)]


def test_stable_growth_rise_passes_fall_fails(history):
    got = screens.stable_growth(history, "2023-01-04").collect()
    tickers = {r.ticker for r in got}
    assert "RISE" in tickers and "FALL" not in tickers
    rise = [r for r in got if r.ticker == "RISE"][0]
    assert (rise.first_close, rise.last_close) == (1000, 1020)
    assert rise.growth == pytest.approx(0.02)


def test_most_stable_ranks_by_range_then_ticker(spark):
    hist = bars(spark, {"B": [("01-02", 100), ("01-03", 101)], "A": [("01-02", 100), ("01-03", 101)],
                        "C": [("01-02", 100), ("01-03", 102)]})
    got = screens.most_stable(hist, "2023-01-03", k=2).orderBy("rank").collect()
    assert [(r.rank, r.ticker) for r in got] == [(1, "A"), (2, "B")]


def test_screen_disagreement(history):
    got = {r.ticker: (r.coded, r.documented) for r in screens.screen_disagreement(history, "2023-01-04").collect()}
    assert got["FALL"] == (True, False)
    assert "RISE" not in got


def test_plan_has_one_exchange_and_no_python(history):
    plan = screens.stability_screen(history)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_input_order_does_not_matter(spark, history):
    shuffled = history.repartition(3).orderBy(F.rand(7))
    assert rows_of(screens.stability_screen(shuffled), "ticker", "date", "ma5") == EXPECTED


def test_max_drawdown_takes_earliest_peak_and_deepest_trough(spark):
    hist = bars(spark, {"D": [("01-02", 100), ("01-03", 120), ("01-04", 90), ("01-05", 120), ("01-06", 60),
                              ("01-09", None), ("01-10", 130)],
                        "Z": [("01-02", 0), ("01-03", 0)]})
    got = [tuple(r) for r in indicators.max_drawdown(hist).collect()]
    assert got == [("D", d("2023-01-03"), 120, d("2023-01-06"), 60, -0.5)]


def test_volume_spikes(spark):
    rows = [(d(f"2023-01-{i:02d}"), 1, 1, 1, 1, v, "V") for i, v in enumerate([10, 10, 10, 31, None, 100], start=2)]
    hist = spark.createDataFrame(rows, "time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, ticker STRING")
    got = [(r.time, r.volume) for r in indicators.volume_spikes(hist, n=3, factor=3.0).orderBy("time").collect()]
    assert got == [(d("2023-01-05"), 31), (d("2023-01-07"), 100)]


def test_top_movers_rank_by_size_and_skip_flat_days(spark):
    hist = bars(spark, {"A": [("01-02", 100), ("01-03", 110)], "B": [("01-02", 100), ("01-03", 110)],
                        "C": [("01-02", 100), ("01-03", 105)], "F": [("01-02", 100), ("01-03", 100)],
                        "L": [("01-02", 100), ("01-03", 80)], "Z": [("01-02", 0), ("01-03", 5)]})
    got = [(r.side, r.rank, r.ticker) for r in market.top_movers(hist, k=2).orderBy("side", "rank").collect()]
    assert got == [("gainer", 1, "A"), ("gainer", 2, "B"), ("loser", 1, "L")]


def test_return_volatility_waits_for_a_full_frame(spark):
    hist = bars(spark, {"V": [("01-02", 100), ("01-03", 110), ("01-04", 99), ("01-05", None), ("01-06", 99)]})
    got = {r.time: r.volatility for r in indicators.return_volatility(hist, n=2).collect()}
    assert got[d("2023-01-03")] is None
    assert got[d("2023-01-04")] == pytest.approx(((0.1 - (-0.1)) ** 2 / 2) ** 0.5)
    assert got[d("2023-01-05")] is None
    assert got[d("2023-01-06")] is None


def test_merge_landing_keeps_the_latest_landing(spark):
    import datetime as dt

    from tickerflow.operators import feed as feed_ops

    schema = ("time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, ticker STRING, "
              "source_file STRING, landed_at TIMESTAMP")
    day, other = d("2024-01-02"), d("2024-01-03")
    early, late = dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 4, 12)
    current = spark.createDataFrame([(day, 1, 1, 1, 10, 5, "A", "f", late), (other, 1, 1, 1, 20, 5, "A", "g", early)],
                                    schema)
    arriving = spark.createDataFrame([(day, 1, 1, 1, 99, 5, "A", "f", early),       # older landing: ignored
                                      (other, 1, 1, 1, 21, 5, "A", "g", late),      # rerun revises the close
                                      (other, 1, 1, 1, 21, 5, "A", "g", late)], schema)
    got = {(r.time, r.close) for r in feed_ops.merge_landing(current, arriving).collect()}
    assert got == {(day, 10), (other, 21)}
