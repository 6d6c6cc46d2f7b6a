"""Operators over price-board polls: the hourly watch of subscribed tickers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.clock import hour_start, local_stamp
from tickerflow.functions.messages import quote_json
from tickerflow.operators.quotes import alerts, with_expected

#: UTC hours of the scheduled polls (10:00 to 15:00 local).
POLL_HOURS = (3, 8)


def normalize_board(board: DataFrame, ticker: str = "ticker", price: str = "price") -> DataFrame:
    """Board rows as quotes: ``poll_id, ticker, price, time`` (local time, whole seconds).

    ``ticker`` and ``price`` name the board's own columns, exactly as its header has them.
    """
    own = {column: F.col(f"`{column.replace('`', '``')}`") for column in (ticker, price)}
    return board.select("poll_id", own[ticker].alias("ticker"), own[price].alias("price"), local_stamp(F.col("polled_at")).alias("time"))


def priced_board(board: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched board quotes with expected price and percentage drop."""
    return with_expected(normalize_board(board), watchlist)


def drop_alerts(board: DataFrame, watchlist: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Alerting board rows with their poll id and alert text."""
    return alerts(priced_board(board, watchlist), threshold).select(
        "poll_id", "ticker", "price", "time", "expected_price", "pct_drop", "message")


def band_check(board: DataFrame) -> DataFrame:
    """Rows priced below the day's floor or above its ceiling; NULL bounds are not checked."""
    checked = board.where(F.col("price").isNotNull() & F.col("floor_price").isNotNull()
                          & F.col("ceiling_price").isNotNull())
    side = (F.when(F.col("price") < F.col("floor_price"), "below")
            .when(F.col("price") > F.col("ceiling_price"), "above"))
    return (checked.select("poll_id", "ticker", "price", F.col("floor_price").alias("floor"),
                           F.col("ceiling_price").alias("ceiling"), side.alias("side"))
            .where(F.col("side").isNotNull()))


def poll_schedule(start: date, end: date, hours: tuple[int, int] = POLL_HOURS) -> str:
    """SQL producing the scheduled (day, hour) slots; sized by the calendar only."""
    return (f"SELECT d AS day, h AS hour FROM (SELECT explode(sequence(DATE'{start}', DATE'{end}')) AS d) "
            f"LATERAL VIEW explode(sequence({hours[0]}, {hours[1]})) t AS h "
            f"WHERE dayofweek(d) BETWEEN 2 AND 6")


def missed_polls(board: DataFrame, start: date, end: date, hours: tuple[int, int] = POLL_HOURS) -> DataFrame:
    """Scheduled weekday poll hours in ``[start, end]`` that left no board row."""
    spark = board.sparkSession
    slots = spark.sql(poll_schedule(start, end, hours)).select("day", F.col("hour").cast("int").alias("hour"))
    seen = (board.select(F.to_date("polled_at").alias("day"), F.hour("polled_at").alias("hour"))
            .where(F.col("day").between(F.lit(start), F.lit(end))).distinct())
    return slots.join(seen, ["day", "hour"], "left_anti")


def publish_values(board: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched board rows encoded as the topic's JSON quote text."""
    quotes = normalize_board(board).join(watchlist.select("ticker"), "ticker", "left_semi")
    return quotes.select("poll_id", "ticker", quote_json(F.col("ticker"), F.col("price"), F.col("time")).alias("value"))


def cooled_alerts(board: DataFrame, watchlist: DataFrame, threshold: float = 10.0) -> DataFrame:
    """One drop alert per ticker and local clock hour.

    The hourly watch polls the board several times within a second or two;
    of the alerts a ticker raises within one local hour only the first (ties
    by poll id) is kept, with the number of alerts it stands for.
    """
    raised = drop_alerts(board, watchlist, threshold).withColumn("hour_start", hour_start(F.col("time")))
    first = F.min(F.struct("time", "poll_id", "price", "expected_price", "pct_drop", "message")).alias("_f")
    return (raised.groupBy("ticker", "hour_start").agg(first, F.count(F.lit(1)).alias("alerts"))
            .select("ticker", "hour_start", F.col("_f.poll_id").alias("poll_id"), F.col("_f.time").alias("time"),
                    F.col("_f.price").alias("price"), F.col("_f.expected_price").alias("expected_price"),
                    F.col("_f.pct_drop").alias("pct_drop"), F.col("_f.message").alias("message"), "alerts"))


def last_board_prices(board: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched ticker and local day, the last priced board row of the day.

    ``ticker, day, board_time, board_price``: the latest ``polled_at`` wins,
    ties by the greatest poll id; halted rows (NULL price) are skipped.  A
    ``max`` over a struct combines map-side, so a heavily polled ticker is
    reduced inside each map task before its shuffle.
    """
    priced = (board.where(F.col("price").isNotNull())
              .join(watchlist.select("ticker"), "ticker", "left_semi"))
    last = F.max(F.struct("polled_at", "poll_id", "price")).alias("_l")
    return (priced.groupBy("ticker", F.to_date(local_stamp(F.col("polled_at"))).alias("day")).agg(last)
            .select("ticker", "day", local_stamp(F.col("_l.polled_at")).alias("board_time"),
                    F.col("_l.price").alias("board_price")))


def board_close_gaps(last_prices: DataFrame, closes: DataFrame) -> DataFrame:
    """The gap between each day's last board price and that day's close.

    ``closes`` holds ``ticker, time, close`` (one current bar per ticker-day).
    ``gap_pct = (board_price - close) / close * 100``; NULL when the day has no
    bar or a zero close, so days the feed lacks stay visible.
    """
    day_closes = closes.select("ticker", F.col("time").alias("day"), "close")
    gap = F.try_divide((F.col("board_price") - F.col("close")).cast("double"),
                       F.col("close").cast("double")) * F.lit(100.0)
    return (last_prices.join(day_closes, ["ticker", "day"], "left")
            .select("ticker", "day", "board_time", "board_price", "close", gap.alias("gap_pct")))


def board_vwap(board: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched ticker and local day, the volume-weighted average board price.

    A poll's ``total_volume`` is the day's volume so far, so the volume traded
    at about a poll's price is its increase over the day's highest total so
    far (the whole total for the first poll), so a total that dips and comes
    back adds nothing.  ``vwap`` is ``sum(price * added) / sum(added)``; halted
    rows (NULL price or volume) are skipped, and a day without added volume
    has a NULL ``vwap``.

    Copies of a poll (same ``poll_id`` and ticker) are collapsed first by a
    hash aggregate that combines map-side; the per-day window then holds one
    row per poll of the ticker.
    """
    watched = (board.where(F.col("price").isNotNull() & F.col("total_volume").isNotNull())
               .join(watchlist.select("ticker"), "ticker", "left_semi"))
    polls = (watched.groupBy("ticker", "poll_id")
             .agg(F.min("polled_at").alias("polled_at"), F.max("price").alias("price"),
                  F.max("total_volume").alias("total_volume"))
             .withColumn("day", F.to_date(local_stamp(F.col("polled_at")))))
    before = Window.partitionBy("ticker", "day").orderBy("polled_at", "poll_id").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("total_volume") - F.coalesce(F.max("total_volume").over(before), F.lit(0)), F.lit(0))
    traded = polls.withColumn("added", added)
    return (traded.groupBy("ticker", "day")
            .agg(F.count(F.lit(1)).alias("polls"), F.sum("added").alias("traded_volume"),
                 F.sum(F.col("price") * F.col("added")).alias("_value"))
            .select("ticker", "day", "polls", "traded_volume",
                    F.when(F.col("traded_volume") > 0,
                           F.col("_value").cast("double") / F.col("traded_volume")).alias("vwap")))
