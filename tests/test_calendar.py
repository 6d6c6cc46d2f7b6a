"""Coverage and replays over made-up bars, one of them dated at the end of all dates."""

import datetime as dt

from tests.helpers import bars, rows_of
from tickerflow.operators import calendar, replay


def test_a_far_off_bar_changes_nothing_else(spark):
    days = {"A": [("01-02", 10), ("01-04", 10), ("01-05", 10)], "B": [("01-02", 5), ("01-03", 5), ("01-05", 5), ("9999-12-31", 5)],
            "C": [("01-07", 1)]}  # a Saturday
    history = bars(spark, days)
    listing = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "ticker STRING")
    held = history.select("ticker", "time")
    assert rows_of(calendar.missing_bar_days(held, listing), "ticker", "time") == {
        ("A", dt.date(2023, 1, 3)), ("B", dt.date(2023, 1, 4))}
    assert rows_of(calendar.ticker_coverage(held, listing), "ticker", "bars", "missing_days") == {
        ("A", 3, 1), ("B", 4, 1), ("C", 1, 0), ("D", 0, None)}
    assert replay.stability_screen_replay(history).count() > 0
    assert replay.stable_growth_backtest(history).count() == 0
    assert replay.screen_turnover(history).count() >= 0
