"""Feed jobs: resolve, audit and report on the landed bar feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import calendar, feed as feed_ops, indicators, market, quality, replay
from tickerflow.plans.screening import SCREEN_INPUT, load_history
from tickerflow.session import prepare, run_folder
from tickerflow.sources import tables
from tickerflow.sources.versioned import DateVersionedTable


FEED_SCHEMA = ("time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, ticker STRING, "
               "source_file STRING, landed_at TIMESTAMP")


def merge_into_bar_table(table: DateVersionedTable, arriving: DataFrame, version: int) -> None:
    """Merge landed feed rows into a bar table kept by calendar month.

    Only the months the rows touch are read, resolved with the new rows and
    written as ``version`` of those months; the rest of the table is left
    as it is.
    """
    spark = arriving.sparkSession
    month = F.trunc("time", "month")
    months = [r[0] for r in arriving.select(month).distinct().collect()]
    existing = table.read(spark, FEED_SCHEMA, months).drop(table.column)
    merged = feed_ops.merge_landing(existing, arriving).withColumn(table.column, month)
    table.replace_parts(merged, version, months)


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    """One current bar per ticker-day, listed or not, with its landing columns.

    Runs the way the bar table is kept: the table is built from the landings
    before the latest landing day, then that day's landings are merged in,
    replacing every bar they revise; the table read back is the result.
    """
    prepare(spark)
    feed = tables.feed(spark, root)
    last_day = feed.agg(F.date_trunc("day", F.max("landed_at"))).first()[0]
    if last_day is None:
        return feed_ops.current_bars(feed)
    # plain comparisons on landed_at reach the Parquet scan as pushed filters
    cut = F.lit(last_day).cast("timestamp")
    table = DateVersionedTable(os.path.join(run_folder(spark, "current-bars"), "bars"), column="month")
    merge_into_bar_table(table, feed.where(F.col("landed_at") < cut), 0)
    merge_into_bar_table(table, feed.where(F.col("landed_at") >= cut), 1)
    return table.read(spark, FEED_SCHEMA).drop(table.column)


def listed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows of listed tickers, repeats kept."""
    prepare(spark)
    return feed_ops.listed(tables.feed(spark, root), tables.listing(spark, root))


def default_run_date(spark: SparkSession, root: str):
    """The latest bar time in the feed."""
    return tables.feed(spark, root).agg(F.max("time")).first()[0]


def daily_extract(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Current bars of listed tickers on ``run_date`` (default: the latest feed day)."""
    run_date = run_date if run_date is not None else default_run_date(spark, root)
    return quality.daily_extract(load_history_between(spark, root, run_date, run_date), run_date)


def load_history_between(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """History restricted to ``[start, end]``; the cut is pushed to the scan.

    Valid wherever no previous bar is needed, because bar resolution is per
    ticker-day.
    """
    prepare(spark)
    raw = feed_ops.between_days(tables.feed(spark, root), start, end)
    return feed_ops.history(raw, tables.listing(spark, root))


def ingest_errors(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Listed tickers with no bars or only incomplete ones in ``[start, end]``."""
    prepare(spark)
    raw = feed_ops.between_days(tables.feed(spark, root), start, end)
    current = feed_ops.current_bars(raw)
    return quality.ingest_errors(current, tables.listing(spark, root), start, end)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return quality.bar_revisions(tables.feed(spark, root))


def ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    days = calendar.bar_days(tables.read_table(spark, root, "daily_bars", ["ticker", "time"]))
    return calendar.ticker_coverage(days, tables.listing(spark, root))


def missing_bar_days(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    days = calendar.bar_days(tables.read_table(spark, root, "daily_bars", ["ticker", "time"]))
    return calendar.missing_bar_days(days, tables.listing(spark, root))


def late_day_files(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return quality.late_day_files(tables.read_table(spark, root, "daily_bars", ["source_file", "landed_at"]))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return market.market_breadth(load_history(spark, root, columns=SCREEN_INPUT + ["volume"]))


def sector_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Daily breadth grouped by the sector of each ticker."""
    sectors = tables.read_table(spark, root, "ticker_sectors", ["ticker", "sector"])
    return market.sector_breadth(load_history(spark, root, columns=SCREEN_INPUT), sectors)


def ticker_performance(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per-ticker performance over ``[start, end]`` (default: all history)."""
    return market.ticker_performance(load_history_between(spark, root, start, end))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return market.return_quantiles(load_history(spark, root, columns=SCREEN_INPUT))


def stability_screen_replay(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The coded screen as each run date in ``[start, end]`` would have returned it."""
    history = _stored(load_history(spark, root, end, columns=SCREEN_INPUT), "history")
    return replay.stability_screen_replay(history, start, end)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a narrow table once for a job that reads it several times."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def outdated_screen_runs(spark: SparkSession, root: str) -> DataFrame:
    """Daily screen runs to repeat, because bars landed late or were revised after them."""
    prepare(spark)
    feed = tables.read_table(spark, root, "daily_bars", ["ticker", "time", "close", "landed_at"])
    first_run = feed.agg(F.to_date(F.min("landed_at"))).first()[0]
    bars = _stored(replay.known_bars(feed_ops.listed(feed, tables.listing(spark, root))), "known-bars")
    return replay.outdated_screen_runs(bars, first_run)


def screen_outcomes(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """What followed the documented screen's picks of each day, next to the whole market."""
    return replay.screen_outcomes(_stored(load_history(spark, root, columns=SCREEN_INPUT), "history"), days)


def stable_growth_backtest(spark: SparkSession, root: str) -> DataFrame:
    return replay.stable_growth_backtest(_stored(load_history(spark, root, columns=SCREEN_INPUT), "history"))


def top_movers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The day's ``k`` biggest gainers and losers by close-to-close return, every day."""
    return market.top_movers(load_history(spark, root, columns=SCREEN_INPUT), k)


def return_volatility(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Rolling ``n``-bar volatility of every listed ticker's daily returns."""
    return indicators.return_volatility(load_history(spark, root, columns=SCREEN_INPUT), n)


def screen_turnover(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Tickers entering and leaving the coded screen's result from one run date to the next."""
    history = _stored(load_history(spark, root, end, columns=SCREEN_INPUT), "history")
    return replay.screen_turnover(history, start, end)
