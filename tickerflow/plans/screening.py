"""Screen and indicator jobs over the bar history of a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import feed as feed_ops
from tickerflow.operators import indicators, screens
from tickerflow.session import prepare
from tickerflow.sources import tables


#: The columns the screens and indicators read.
SCREEN_INPUT = ["time", "ticker", "close"]


def load_history(spark: SparkSession, root: str, end=None, columns: list[str] | None = None) -> DataFrame:
    """Current bars of listed tickers, optionally up to ``end`` (pushed to the scan)
    and narrowed to ``columns``."""
    prepare(spark)
    raw = feed_ops.between_days(tables.feed(spark, root), None, end)
    return feed_ops.history(raw, tables.listing(spark, root), columns)


def stability_screen(spark: SparkSession, root: str) -> DataFrame:
    """Coded stability screen over all history."""
    return screens.stability_screen(load_history(spark, root, columns=SCREEN_INPUT))


def bar_features(spark: SparkSession, root: str) -> DataFrame:
    return indicators.bar_features(load_history(spark, root, columns=SCREEN_INPUT)).select(
        "ticker", "time", "close", "prev_close", "ma5", "date", "three_months_ago",
        "lookback_dow", "month", "lookback_month", "deviation")


def band_breaches(spark: SparkSession, root: str) -> DataFrame:
    return screens.band_breaches(load_history(spark, root, columns=SCREEN_INPUT))


def excluded_tickers(spark: SparkSession, root: str) -> DataFrame:
    return screens.excluded_tickers(load_history(spark, root, columns=SCREEN_INPUT))


def lookback_breaches(spark: SparkSession, root: str) -> DataFrame:
    return screens.lookback_breaches(load_history(spark, root, columns=SCREEN_INPUT))


def moving_average(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return indicators.moving_average(load_history(spark, root, columns=SCREEN_INPUT), n=n)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return indicators.daily_returns(load_history(spark, root, columns=SCREEN_INPUT))


def stable_growth_screen(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return screens.stable_growth(load_history(spark, root, columns=SCREEN_INPUT), as_of)


def most_stable_top_k(spark: SparkSession, root: str, as_of=None, k: int = 10) -> DataFrame:
    return screens.most_stable(load_history(spark, root, columns=SCREEN_INPUT), as_of, k)


def screen_disagreement(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return screens.screen_disagreement(load_history(spark, root, columns=SCREEN_INPUT), as_of)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Deepest peak-to-trough fall of every listed ticker over its history."""
    return indicators.max_drawdown(load_history(spark, root, columns=SCREEN_INPUT))


def volume_spikes(spark: SparkSession, root: str, n: int = 20, factor: float = 3.0) -> DataFrame:
    """Bars trading more than ``factor`` times their trailing ``n``-bar mean volume."""
    return indicators.volume_spikes(load_history(spark, root, columns=SCREEN_INPUT + ["volume"]), n, factor)
