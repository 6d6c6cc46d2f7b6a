"""Filling holes in the bar history from the files uploaded since."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators import calendar, loads
from tickerflow.operators.feed import listed

PRICES = ["open", "high", "low", "close"]


def history_holes(current: DataFrame, listing: DataFrame) -> DataFrame:
    """``ticker, time, hole``: listed tickers' market days without a bar (``missing``) or with a NULL price (``incomplete``)."""
    lacking = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PRICES])
    incomplete = listed(current, listing).where(lacking).select("ticker", "time", F.lit("incomplete").alias("hole"))
    missing = calendar.missing_bar_days(current.select("ticker", "time"), listing)
    return missing.withColumn("hole", F.lit("missing")).unionByName(incomplete)


def uploaded_bars(files: DataFrame) -> DataFrame:
    """The best complete bar of each ticker and day in the uploads that load within their budget of bad records.

    The latest upload wins, and within it the greatest bar by close, open, high, low and volume, NULL lowest.
    """
    from_csv, _ = loads.passing_bar_rows(loads.daily_bar_files(files))
    from_json, _ = loads.passing_json_rows(loads.json_row_files(files))
    order = ["modified_at", "file_id", "close", "open", "high", "low", "volume"]
    return (from_csv.unionByName(from_json).dropna(subset=[*PRICES, "ticker", "time"])
            .join(files.select("file_id", "modified_at"), "file_id")
            .groupBy("ticker", "time").agg(F.max(F.struct(*order)).alias("_best"))
            .select("ticker", "time", *[f"_best.{c}" for c in [*PRICES, "volume", "file_id"]]))


def repaired_holes(current: DataFrame, listing: DataFrame, files: DataFrame) -> DataFrame:
    """Every hole with the bar that fills it and its ``file_id``; these are NULL where no upload has one."""
    return history_holes(current, listing).join(uploaded_bars(files), ["ticker", "time"], "left")
