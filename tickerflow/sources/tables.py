"""Scans of the market tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Scans name
the columns they need so that Parquet column pruning applies even before
Catalyst sees the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_COLUMNS = ["time", "open", "high", "low", "close", "volume", "ticker"]
FEED_COLUMNS = BAR_COLUMNS + ["source_file", "landed_at"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed vendor feed ``daily_bars``: bars plus landing metadata."""
    return read_table(spark, root, "daily_bars", FEED_COLUMNS)


def listing(spark: SparkSession, root: str) -> DataFrame:
    """The exchange's ticker list, reduced to the join key."""
    return read_table(spark, root, "listings", ["ticker"])


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist", ["ticker", "expected_price"])


def board_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "board_polls")


def quote_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_messages", ["message_id", "publish_time", "data"])


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")
