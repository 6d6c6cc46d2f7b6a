"""Operators over the quote topic (``quote_messages``).

The topic redelivers messages (a copy repeats the whole row), so every
operator starts from :func:`decoded` (one row per distinct ``message_id``).
The de-duplication is a hash aggregate over the decoded row, which is
spread by message however skewed tickers are, and which combines map-side,
so even a message redelivered many times sends at most one copy per map
task to the exchange; per-ticker statistics then use
aggregates with map-side partial aggregation, never per-ticker windows, so
a ticker carrying a third of all messages is reduced inside each map task
before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.clock import hour_start, is_weekday, local_to_instant
from tickerflow.functions.messages import decode_messages
from tickerflow.functions.prices import alert_message, pct_drop

QUOTE_COLUMNS = ["message_id", "ticker", "price", "time"]
ALERT_THRESHOLD = 10.0


def decode(messages: DataFrame, keep: tuple[str, ...] = ("publish_time",)) -> DataFrame:
    """Every message decoded: ``message_id, ticker, price, time, reason`` plus ``keep`` columns.

    Copies are not removed here; see :func:`decoded`.
    """
    decoded_ = decode_messages(messages.select("message_id", *keep, "data"))
    return decoded_.select("message_id", *QUOTE_COLUMNS[1:], "reason", *keep)


def spread(messages: DataFrame) -> DataFrame:
    """Spread messages evenly over the cores when the scan gives too few tasks.

    Decoding is the costly step, and a topic landed as a few large files
    yields fewer scan tasks than cores.  The spread is round-robin rather
    than by ``message_id``: redelivered copies of one message then land in
    many tasks instead of one, and the later ``distinct`` collapses them in
    each task before its own (narrow, payload-free) exchange.  Inputs split
    into enough files are left alone and decoded inside their scan tasks.
    """
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < parallelism:
        return messages.repartition(parallelism)
    return messages


def decoded(messages: DataFrame, keep: tuple[str, ...] = ("publish_time",)) -> DataFrame:
    """One decoded row per distinct ``message_id``.

    Redelivered copies repeat the whole row, so they decode to identical
    rows and a ``distinct`` (a hash aggregate with map-side partial
    aggregation) removes them.  Decoding first narrows each row: the
    multi-kilobyte payload never reaches the de-duplicating shuffle.
    """
    return decode(spread(messages), keep).distinct()


def good_quotes(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct good quotes: ``message_id, ticker, price, time`` plus ``keep``."""
    return (decoded(messages, keep).where(F.col("reason").isNull())
            .select(*QUOTE_COLUMNS, *keep))


def decode_report(messages: DataFrame) -> DataFrame:
    """One row per distinct message: the quote or the reject reason."""
    return decoded(messages, ()).select(*QUOTE_COLUMNS, "reason")


def watched(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Quotes whose ticker equals a watched ticker exactly."""
    return quotes.join(watchlist.select("ticker"), "ticker", "left_semi").select(*quotes.columns)


def with_expected(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched quotes with ``expected_price`` and ``pct_drop`` attached.

    An inner equi-join on ``ticker``; the watchlist's ticker is unique, so
    rows are never multiplied.  The planner broadcasts the watchlist when its
    measured size allows, and shuffles both sides otherwise.
    """
    joined = quotes.join(watchlist.select("ticker", "expected_price"), "ticker")
    return (joined.select(*quotes.columns, "expected_price")
            .withColumn("pct_drop", pct_drop(F.col("price"), F.col("expected_price"))))


def alerts(priced: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Priced quotes dropping ``threshold`` percent or more, with the alert text.

    The threshold applies before rounding; a NULL price never alerts.
    """
    return (priced.where(F.col("pct_drop") >= F.lit(float(threshold)))
            .withColumn("message", alert_message(F.col("ticker"), F.col("pct_drop"))))


def drop_episodes(priced: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Unbroken runs of quotes that sit ``threshold`` percent or more below the expected price.

    ``priced`` comes from :func:`with_expected`.  A ticker's quotes are ordered by time and
    message.  Stretches of low and other quotes are found within slices of one hour, so that
    a heavily quoted ticker is spread over tasks.  Only the first and the last stretch of a
    slice can go on in another one; those few rows are joined ticker by ticker.
    """
    own = Window.partitionBy("ticker", "_hour").orderBy("time", "message_id")
    low = F.coalesce(F.col("pct_drop") >= F.lit(float(threshold)), F.lit(False))
    quotes = priced.select("ticker", "time", "message_id", "pct_drop", low.alias("_low"), F.date_trunc("hour", "time").alias("_hour"))
    turns = quotes.withColumn("_turn", F.coalesce((F.lag("_low").over(own) != F.col("_low")).cast("int"), F.lit(0)))
    stretches = (turns.withColumn("_n", F.sum("_turn").over(own)).groupBy("ticker", "_hour", "_n").agg(
        F.first("_low").alias("_low"), F.min(F.struct("time", "message_id")).alias("_start"), F.max("time").alias("end_time"),
        F.count("*").alias("quotes"), F.max("pct_drop").alias("max_drop")))
    in_slice = Window.partitionBy("ticker", "_hour").orderBy("_n")
    placed = stretches.withColumn("_next", F.lead("_start.time").over(in_slice))
    inner = placed.where("_low AND _n > 0 AND _next IS NOT NULL")

    by_ticker = Window.partitionBy("ticker").orderBy("_hour", "_n")
    edges = placed.where("_n = 0 OR _next IS NULL").withColumn("_next", F.coalesce("_next", F.lead("_start.time").over(by_ticker)))
    goes_on = F.lag("_low").over(by_ticker) & (F.lag("_hour").over(by_ticker) != F.col("_hour"))
    joined = (edges.withColumn("_begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("_episode", F.sum("_begins").over(by_ticker)).where("_low")
              .groupBy("ticker", "_episode").agg(
                  F.min("_start").alias("_start"), F.max("end_time").alias("end_time"), F.sum("quotes").alias("quotes"),
                  F.max("max_drop").alias("max_drop"), F.max_by("_next", F.struct("_hour", "_n")).alias("_next")))
    columns = [F.col("_start.message_id").alias("first_message_id"), "ticker", F.col("_start.time").alias("start_time"),
               "end_time", "quotes", "max_drop", F.col("_next").alias("recovered_at")]
    return inner.select(*columns).unionByName(joined.select(*columns))


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejects per UTC publish day and reason."""
    rejects = decoded(messages).where(F.col("reason").isNotNull())
    return (rejects.groupBy(F.to_date("publish_time").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def repeated_polls(quotes: DataFrame) -> DataFrame:
    """(ticker, time) held by more than one good message, with the distinct price count."""
    return (quotes.groupBy("ticker", "time")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("price").alias("prices"))
            .where(F.col("messages") > 1))


def latest_per_ticker(quotes: DataFrame) -> DataFrame:
    """Each ticker's quote with the greatest time, ties by greatest ``message_id``.

    ``max`` over a struct is idempotent, so redelivered copies need no
    de-duplication and the aggregate combines map-side.
    """
    best = F.max(F.struct("time", "message_id", "price")).alias("_b")
    return (quotes.groupBy("ticker").agg(best)
            .select("ticker", F.col("_b.time").alias("time"), F.col("_b.price").alias("price"),
                    F.col("_b.message_id").alias("message_id")))


def hourly_bars(quotes: DataFrame) -> DataFrame:
    """Hourly OHLC per ticker: open and close by time (ties by message_id), quote count."""
    first = F.min(F.struct("time", "message_id", "price")).alias("_o")
    last = F.max(F.struct("time", "message_id", "price")).alias("_c")
    return (quotes.groupBy("ticker", hour_start(F.col("time")).alias("hour_start"))
            .agg(first, last, F.max("price").alias("high"), F.min("price").alias("low"),
                 F.count(F.lit(1)).alias("quotes"))
            .select("ticker", "hour_start", F.col("_o.price").alias("open"), "high", "low",
                    F.col("_c.price").alias("close"), "quotes"))


def session_quotes(quotes: DataFrame, hours: tuple[int, int] = (10, 15)) -> DataFrame:
    """Quotes taken Monday to Friday within the session hours (inclusive)."""
    return quotes.where(is_weekday(F.col("time")) & F.hour("time").between(*hours))


def hourly_snapshots(quotes: DataFrame, hours: tuple[int, int] = (10, 15)) -> DataFrame:
    """One quote per ticker and session hour: the earliest, ties by lowest price."""
    first = F.min(F.struct("time", "price")).alias("_f")
    return (session_quotes(quotes, hours)
            .groupBy("ticker", hour_start(F.col("time")).alias("hour_start"))
            .agg(first)
            .select("ticker", "hour_start", F.col("_f.time").alias("time"), F.col("_f.price").alias("price")))


def alert_daily_summary(alerting: DataFrame) -> DataFrame:
    """Per ticker and local day: alert count, deepest drop, first alert time."""
    return (alerting.groupBy("ticker", F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.max("pct_drop").alias("max_drop"),
                 F.min("time").alias("first_alert")))


def approx_distinct_tickers(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per local day (HyperLogLog++, relative error ``rsd``)."""
    return (quotes.groupBy(F.to_date("time").alias("day"))
            .agg(F.approx_count_distinct("ticker", rsd).alias("tickers")))


def approx_drop_quantiles(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per watched ticker: quote count and approximate median and 90th percentile drop."""
    q = F.percentile_approx("pct_drop", [0.5, 0.9], accuracy)
    return (priced.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q"))
            .select("ticker", "quotes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_hitters(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers carrying at least ``min_share`` of all good quotes.

    Counts per ticker are exact (partial aggregation keeps the shuffle to one
    row per ticker per map task); the total is a scalar subquery over those
    counts, which reuses their exchange.
    """
    per_ticker = quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"))
    total = per_ticker.agg(F.sum("_n")).scalar()
    return (per_ticker.select("ticker", (F.col("_n") / total).alias("share"))
            .where(F.col("share") >= F.lit(float(min_share))))


def late_quotes(quotes: DataFrame, limit_seconds: int = 600) -> DataFrame:
    """Good quotes published more than ``limit_seconds`` after they were taken."""
    taken = local_to_instant(F.col("time"))
    lag = F.floor((F.unix_micros("publish_time") - F.unix_micros(taken)) / F.lit(1_000_000)).cast("bigint")
    return (quotes.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > F.lit(limit_seconds))
            .select("message_id", "ticker", "time", "publish_time", "lag_seconds"))


def watchlist_audit(watchlist: DataFrame, listing: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per watched ticker: listed?, number of good quotes, last quote time."""
    stats = quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("quotes"), F.max("time").alias("last_time"))
    flagged = watchlist.select("ticker").join(listing.select("ticker").withColumn("listed", F.lit(True)),
                                              "ticker", "left")
    return (flagged.join(stats, "ticker", "left")
            .select("ticker", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"), "last_time"))
