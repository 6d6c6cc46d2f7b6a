"""Feed audits: revisions, validation rules, landing reports and ingest errors.

All of these are aggregates with map-side partial aggregation, or per-row
rules; none needs the per-ticker time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.feed import resolution_key

from tickerflow.sources.tables import BAR_COLUMNS

PRICE_COLUMNS = ["open", "high", "low", "close"]


def bar_revisions(feed: DataFrame) -> DataFrame:
    """Ticker-days whose landings carry more than one distinct bar.

    ``versions`` counts distinct (open, high, low, close, volume) tuples with
    NULL equal to NULL (a struct compares that way), ``landings`` distinct
    ``landed_at`` values; ``current_close`` is the close of the current bar.

    One aggregate by (ticker, time): the version and landing sets and the
    current row (:func:`current_bars`' struct maximum) all combine
    map-side, so repeated copies collapse before the exchange.
    """
    key = resolution_key(feed.columns)
    stats = (feed.groupBy("ticker", "time")
             .agg(F.size(F.collect_set(F.struct(*PRICE_COLUMNS, "volume"))).alias("versions"),
                  F.size(F.collect_set("landed_at")).alias("landings"),
                  F.max(F.struct(*key)).alias("_best")))
    return (stats.where(F.col("versions") > 1)
            .select("ticker", "time", F.col("versions").cast("bigint").alias("versions"),
                    F.col("landings").cast("bigint").alias("landings"), F.col("_best.close").alias("current_close")))


def _rule(name: str, cond) -> F.Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def quality_rules(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Adds ``rules``: the array of every validation rule a bar breaks.

    The listing test is a left outer join to a flag column, so bars are
    neither dropped nor multiplied (the listing's ticker is unique).
    """
    flagged = current.join(listing.select("ticker").withColumn("_listed", F.lit(True)), "ticker", "left")
    prices = [F.col(c) for c in PRICE_COLUMNS]
    any_null = F.lit(False)
    for p in prices:
        any_null = any_null | p.isNull()
    nonpositive = F.lit(False)
    for p in prices:
        nonpositive = nonpositive | (p <= 0)
    all_present = ~any_null
    outside = all_present & ((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
                             | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")))
    rules = F.array_compact(F.array(
        _rule("null_price", any_null),
        _rule("null_volume", F.col("volume").isNull()),
        _rule("nonpositive_price", nonpositive),
        _rule("high_below_low", F.col("high") < F.col("low")),
        _rule("outside_range", outside),
        _rule("negative_volume", F.col("volume") < 0),
        _rule("weekend", F.dayofweek("time").isin(1, 7)),
        _rule("unlisted", F.col("_listed").isNull()),
    ))
    return flagged.withColumn("rules", rules).drop("_listed")


def bar_quality_audit(current: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per failing current bar and broken rule."""
    return (quality_rules(current, listing)
            .select("ticker", "time", F.explode("rules").alias("rule")))


def late_day_files(feed: DataFrame) -> DataFrame:
    """How each ``daily_data/bars_YYYY-MM-DD.csv`` file landed.

    ``late`` is true when the first landing falls on a later UTC date than the
    day in the file name.
    """
    daily = feed.where(F.col("source_file").rlike(r"^daily_data/bars_\d{4}-\d{2}-\d{2}\.csv$"))
    agg = (daily.groupBy("source_file")
           .agg(F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
                F.count_distinct("landed_at").alias("landings"),
                F.count(F.lit(1)).alias("row_count")))
    file_day = F.try_to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    return (agg.withColumn("file_day", file_day)
            .withColumn("late", F.to_date("first_landed") > F.col("file_day"))
            .select("source_file", "file_day", "first_landed", "last_landed", "landings", "row_count", "late"))


def ingest_errors(current: DataFrame, listing: DataFrame, start=None, end=None) -> DataFrame:
    """Error ledger of an ingest over ``[start, end]``.

    One row per listed ticker with ``no data`` (no current bar in range) or
    ``incomplete bar`` (one of its bars lacks a price).  ``stock`` is the
    ticker as listed.
    """
    in_range = current
    if start is not None:
        in_range = in_range.where(F.col("time") >= F.lit(start).cast("date"))
    if end is not None:
        in_range = in_range.where(F.col("time") <= F.lit(end).cast("date"))
    incomplete = F.lit(False)
    for c in PRICE_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    per_ticker = (in_range.groupBy("ticker")
                  .agg(F.max(incomplete.cast("int")).alias("_incomplete")))
    joined = listing.select("ticker").join(per_ticker, "ticker", "left")
    error = (F.when(F.col("_incomplete").isNull(), F.lit("no data"))
             .when(F.col("_incomplete") == 1, F.lit("incomplete bar")))
    return (joined.select(F.col("ticker").alias("stock"), error.alias("error"))
            .where(F.col("error").isNotNull()))


def daily_extract(current_listed: DataFrame, run_date) -> DataFrame:
    """The current bars of listed tickers on one run date, values as landed."""
    return current_listed.where(F.col("time") == F.lit(run_date).cast("date")).select(*BAR_COLUMNS)
