"""Batch jobs over the quote topic and the price board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import board as board_ops
from tickerflow.operators import feed as feed_ops
from tickerflow.operators import market, screens
from tickerflow.operators import quotes as q
from tickerflow.plans.screening import SCREEN_INPUT, load_history
from tickerflow.session import prepare
from tickerflow.sources import tables


def _messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.quote_messages(spark, root)


def _good(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return q.good_quotes(_messages(spark, root), keep)


def decode_quote_messages(spark: SparkSession, root: str) -> DataFrame:
    return q.decode_report(_messages(spark, root))


def watched_quotes(spark: SparkSession, root: str) -> DataFrame:
    return q.watched(_good(spark, root), tables.watchlist(spark, root))


def quote_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.reject_summary(_messages(spark, root))


def repeated_polls(spark: SparkSession, root: str) -> DataFrame:
    return q.repeated_polls(_good(spark, root))


def latest_quote_per_ticker_batch(spark: SparkSession, root: str) -> DataFrame:
    """Latest good quote per ticker, computed over the whole topic at once."""
    return q.latest_per_ticker(q.good_quotes(_messages(spark, root)))


def hourly_quote_bars(spark: SparkSession, root: str) -> DataFrame:
    return q.hourly_bars(_good(spark, root))


def hourly_snapshots_batch(spark: SparkSession, root: str) -> DataFrame:
    return q.hourly_snapshots(_good(spark, root))


def _alerting(spark: SparkSession, root: str) -> DataFrame:
    return q.alerts(q.with_expected(_good(spark, root), tables.watchlist(spark, root)))


def drop_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long each watched ticker stayed well below its expected price, and when it recovered."""
    return q.drop_episodes(q.with_expected(_good(spark, root), tables.watchlist(spark, root)))


def ticker_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's table: price history, screen result and latest quote of each listed ticker."""
    history = load_history(spark, root, columns=SCREEN_INPUT)
    return market.ticker_dashboard(
        tables.listing(spark, root), history, screens.stability_screen(history), latest_quote_per_ticker_batch(spark, root),
        tables.watchlist(spark, root))


def alert_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.alert_daily_summary(_alerting(spark, root))


def alerts_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every alerting good quote of the whole topic, with its message id."""
    return _alerting(spark, root).select(*q.QUOTE_COLUMNS, "expected_price", "pct_drop", "message")


def approx_distinct_quoted_tickers(spark: SparkSession, root: str) -> DataFrame:
    return q.approx_distinct_tickers(_good(spark, root))


def approx_drop_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return q.approx_drop_quantiles(q.with_expected(_good(spark, root), tables.watchlist(spark, root)))


def heavy_hitter_tickers(spark: SparkSession, root: str) -> DataFrame:
    return q.heavy_hitters(_good(spark, root))


def late_quote_report(spark: SparkSession, root: str, limit_seconds: int = 600) -> DataFrame:
    return q.late_quotes(_good(spark, root, ("publish_time",)), limit_seconds)


def watchlist_audit(spark: SparkSession, root: str) -> DataFrame:
    return q.watchlist_audit(tables.watchlist(spark, root), tables.listing(spark, root), _good(spark, root))


def _board(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.board_polls(spark, root)


def normalize_board(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.normalize_board(_board(spark, root))


def quotes_with_expected(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.priced_board(_board(spark, root), tables.watchlist(spark, root))


def drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.drop_alerts(_board(spark, root), tables.watchlist(spark, root))


def board_band_check(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.band_check(_board(spark, root))


def missed_polls(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Missed poll hours in ``[start, end]`` (default: the days the board was polled)."""
    board = _board(spark, root)
    if start is None or end is None:
        lo, hi = board.agg(F.min(F.to_date("polled_at")), F.max(F.to_date("polled_at"))).first()
        start, end = start or lo, end or hi
    if start is None or end is None:  # never polled
        return spark.createDataFrame([], "day DATE, hour INT")
    return board_ops.missed_polls(board, start, end)


def publish_board_quotes_batch(spark: SparkSession, root: str) -> DataFrame:
    return board_ops.publish_values(_board(spark, root), tables.watchlist(spark, root))


def cooled_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Board drop alerts, one per ticker and local hour."""
    return board_ops.cooled_alerts(_board(spark, root), tables.watchlist(spark, root))


def watchlist_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per watched ticker and local day, the last board price against the day's close.

    A stale or mistyped expected price shows up as a board price that keeps
    drifting from the official close.  Only the feed rows of ticker-days the
    board saw are resolved: resolution is per ticker-day, so the semi join on
    ``(ticker, time)`` commutes with it and narrows the feed before its
    exchange.
    """
    last = board_ops.last_board_prices(_board(spark, root), tables.watchlist(spark, root))
    keys = last.select("ticker", F.col("day").alias("time"))
    rows = tables.feed(spark, root).join(keys, ["ticker", "time"], "left_semi")
    closes = feed_ops.history(rows, tables.listing(spark, root), ["close"])
    return board_ops.board_close_gaps(last, closes)


def board_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average board price per watched ticker and local day."""
    return board_ops.board_vwap(_board(spark, root), tables.watchlist(spark, root))
