"""Market-wide daily statistics and per-ticker performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.prices import pct_drop
from tickerflow.operators.indicators import daily_returns, with_prev_close

#: Rank accuracy of the approximate quantiles: the relative rank error is
#: ``1 / QUANTILE_ACCURACY`` of the group size.
QUANTILE_ACCURACY = 10_000


def market_breadth(history: DataFrame) -> DataFrame:
    """Per bar time: advancers, decliners, unchanged, traded bars and total volume.

    Two exchanges: by ticker for the previous close, then a partial/final
    aggregate by time.
    """
    moves = with_prev_close(history)
    close, prev = F.col("close"), F.col("prev_close")
    return (moves.groupBy("time")
            .agg(F.count(F.when(close > prev, 1)).alias("advancers"),
                 F.count(F.when(close < prev, 1)).alias("decliners"),
                 F.count(F.when(close == prev, 1)).alias("unchanged"),
                 F.count(F.when(F.col("volume") > 0, 1)).alias("traded"),
                 F.sum("volume").alias("total_volume")))


def sector_breadth(history: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per bar time and sector: advancers, decliners and unchanged.

    Tickers without a row or with a NULL sector in ``sectors`` count as
    ``unclassified``.  Counts combine map-side, so a large sector is no hot key.
    """
    moves = with_prev_close(history).join(sectors.select("ticker", "sector"), "ticker", "left")
    close, prev = F.col("close"), F.col("prev_close")
    return (moves.groupBy("time", F.coalesce("sector", F.lit("unclassified")).alias("sector"))
            .agg(F.count(F.when(close > prev, 1)).alias("advancers"),
                 F.count(F.when(close < prev, 1)).alias("decliners"),
                 F.count(F.when(close == prev, 1)).alias("unchanged")))


def ticker_performance(window_bars: DataFrame) -> DataFrame:
    """First and last close, change, range, volume and bar count per ticker.

    ``window_bars`` are history bars already cut to the window; the cut
    commutes with bar resolution, so it is pushed to the scan.
    """
    agg = (window_bars.groupBy("ticker")
           .agg(F.min_by("close", "time").alias("first_close"),
                F.max_by("close", "time").alias("last_close"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                F.sum("volume").alias("volume"),
                F.count(F.lit(1)).alias("bars")))
    change = F.try_divide((F.col("last_close") - F.col("first_close")).cast("double"),
                          F.col("first_close").cast("double")) * F.lit(100.0)
    return agg.select("ticker", "first_close", "last_close", change.alias("change_pct"),
                      "high", "low", "volume", "bars")


def return_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of each day's returns across tickers.

    ``percentile_approx`` keeps a mergeable sketch per day, so partial
    aggregation bounds the shuffle however many tickers trade that day.
    """
    rets = daily_returns(history).where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.25, 0.5, 0.75], accuracy)
    return (rets.groupBy("time")
            .agg(F.count(F.lit(1)).alias("tickers"), q.alias("_q"))
            .select("time", "tickers", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def top_movers(history: DataFrame, k: int = 5) -> DataFrame:
    """Per bar time, the ``k`` biggest gainers and the ``k`` biggest losers.

    ``side`` is ``gainer`` (return above zero) or ``loser`` (below zero);
    ``rank`` orders by the size of the move, ties by ticker.  The rank filter
    lets Spark cut each map partition to its own top ``k`` per day and side
    before the exchange, so the shuffle carries at most ``k`` rows per day,
    side and map task however many tickers trade.
    """
    rets = daily_returns(history).where(F.col("ret").isNotNull() & (F.col("ret") != 0))
    side = F.when(F.col("ret") > 0, F.lit("gainer")).otherwise(F.lit("loser"))
    order = Window.partitionBy("time", "side").orderBy(F.abs("ret").desc(), F.col("ticker").asc())
    return (rets.withColumn("side", side)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("time", "side", F.col("rank").cast("int").alias("rank"), "ticker", "prev_close", "close", "ret"))


def ticker_dashboard(listing: DataFrame, history: DataFrame, stable: DataFrame, latest: DataFrame, watchlist: DataFrame,
                     days: int = 90) -> DataFrame:
    """One row per listed ticker: recent price history, screen result and latest quote.

    ``change_pct`` compares the last close with the first one of the ``days`` days before it.
    ``stable`` has the tickers that the coded screen returns, ``latest`` each ticker's latest quote.
    """
    recent = (history.withColumn("last_time", F.max("time").over(Window.partitionBy("ticker")))
              .where(F.col("time") >= F.date_sub("last_time", days)).groupBy("ticker").agg(
                  F.max("time").alias("last_time"), F.max_by("close", "time").alias("last_close"), F.min_by("close", "time").alias("_first")))
    change = F.try_divide((F.col("last_close") - F.col("_first")).cast("double"), F.col("_first").cast("double")) * F.lit(100.0)
    return (listing.select("ticker").join(recent, "ticker", "left")
            .join(stable.select("ticker", F.lit(True).alias("_stable")).distinct(), "ticker", "left")
            .join(latest.select("ticker", F.col("time").alias("quote_time"), "price"), "ticker", "left")
            .join(watchlist.select("ticker", "expected_price"), "ticker", "left")
            .select("ticker", "last_time", "last_close", change.alias("change_pct"), F.coalesce("_stable", F.lit(False)).alias("stable"),
                    "quote_time", "price", "expected_price", pct_drop(F.col("price"), F.col("expected_price")).alias("pct_drop")))
