"""Market days and per-ticker coverage of them.

Coverage needs only which (ticker, day) pairs hold a current bar.  Every
ticker-day present in the feed has exactly one current bar, so these
operators take ``bar_days``: the distinct ``(ticker, time)`` pairs of the
feed, a hash aggregate with map-side combining instead of a full
resolution of the feed.

Market days are the distinct Monday-to-Friday bar times.  Ranges of days are handled
as ranges of numbers over the days that occur, never as every calendar date, so one
bar with a far-off date costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def market_days(bars: DataFrame) -> DataFrame:
    """Distinct Monday-to-Friday times among ``bars``: one column ``time``."""
    return bars.select("time").where(~F.dayofweek("time").isin(1, 7)).distinct()


def market_day_index(bars: DataFrame) -> DataFrame:
    """Every distinct bar time with ``market`` (1 on a market day) and ``upto``, the
    number of market days on or before it."""
    running = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    marked = bars.select("time").distinct().withColumn("market", F.when(F.dayofweek("time").isin(1, 7), 0).otherwise(1))
    return marked.select("time", "market", F.sum("market").over(running).alias("upto"))


def bar_days(feed: DataFrame) -> DataFrame:
    """The distinct ``(ticker, time)`` pairs of the feed: the days with a current bar."""
    return feed.select("ticker", "time").distinct()


def ticker_coverage(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Per listed ticker: first and last bar time, bar count and missing market days.

    ``current`` needs only ``ticker`` and ``time``, one row per ticker-day.
    """
    index = market_day_index(current)
    spans = (current.groupBy("ticker")
             .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                  F.count(F.lit(1)).alias("bars"),
                  F.sum(F.when(~F.dayofweek("time").isin(1, 7), 1).otherwise(0)).alias("_weekday_bars")))
    last, first = index.alias("last"), index.alias("first")
    covered = (spans.join(last, F.col("last_time") == F.col("last.time"), "left")
               .join(first, F.col("first_time") == F.col("first.time"), "left"))
    before_first = F.col("first.upto") - F.col("first.market")
    missing = F.col("last.upto") - before_first - F.col("_weekday_bars")
    stats = covered.select("ticker", "first_time", "last_time", "bars", missing.alias("missing_days"))
    return (listing.select("ticker").join(stats, "ticker", "left")
            .select("ticker", "first_time", "last_time",
                    F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
                    F.col("missing_days").cast("bigint").alias("missing_days")))


def missing_bar_days(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Market days strictly inside a listed ticker's bar span without a bar.

    ``current`` needs only ``ticker`` and ``time``, one row per ticker-day.

    Market days are numbered; between a bar and the ticker's next one, the numbers
    in between are the missing days, so only real gaps are expanded.
    """
    index = market_day_index(current)
    listed = current.join(listing.select("ticker"), "ticker", "left_semi").join(index, "time")
    w = Window.partitionBy("ticker").orderBy("time")
    before_next = F.lead(F.col("upto") - F.col("market")).over(w)
    gaps = listed.select("ticker", "upto", before_next.alias("_last")).where(F.col("_last") > F.col("upto"))
    missing = gaps.select("ticker", F.explode(F.sequence(F.col("upto") + 1, F.col("_last"))).alias("upto"))
    return missing.join(index.where("market = 1").select("upto", "time"), "upto").select("ticker", "time")
