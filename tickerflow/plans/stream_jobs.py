"""Streaming jobs run to completion over a table root.

Each job reads its source table as a file stream, runs with
``trigger(availableNow=True)`` under a checkpoint in a fresh run folder of
the shared checkpoint root, and returns its output table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import quotes as q
from tickerflow.session import prepare, run_folder
from tickerflow.sources import streams, tables
from tickerflow.sources.versioned import DateVersionedTable, VersionedTable
from tickerflow.streaming import arrivals, board, topic
from tickerflow.streaming.runner import drain


def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    prepare(spark)
    folder = run_folder(spark, name)
    return folder, os.path.join(folder, "_checkpoint")


def _read_batches(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """All batch folders of a ``foreachBatch`` table, without the batch column."""
    try:
        return spark.read.parquet(path).select(*columns)
    except Exception as error:  # a stream that saw no input wrote no folder
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise


def _few_files(spark: SparkSession, root: str) -> bool:
    """Whether the topic table splits into fewer scan tasks than cores."""
    parallelism = spark.sparkContext.defaultParallelism
    return tables.quote_messages(spark, root).rdd.getNumPartitions() < parallelism


QUOTE_SCHEMA = "message_id BIGINT, ticker STRING, price BIGINT, time TIMESTAMP_NTZ"
ALERT_SCHEMA = QUOTE_SCHEMA + ", expected_price BIGINT, pct_drop DOUBLE, message STRING"
BAR_ROW_SCHEMA = ("time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, "
                  "ticker STRING, file_id BIGINT")
BAR_ROW_COLUMNS = ["time", "open", "high", "low", "close", "volume", "ticker", "file_id"]


def ingest_quote_messages(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "ingest-quotes")
    quotes, rejects = os.path.join(folder, "quotes"), os.path.join(folder, "rejects")
    drain(topic.ingest_quotes(streams.topic_stream(spark, root), quotes, rejects, checkpoint))
    return _read_batches(spark, quotes, q.QUOTE_COLUMNS, QUOTE_SCHEMA)


def alert_stream(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "alert-stream")
    outbox = os.path.join(folder, "outbox")
    drain(topic.stream_alerts(streams.topic_stream(spark, root), tables.watchlist(spark, root), outbox, checkpoint))
    return _read_batches(spark, outbox, [*q.QUOTE_COLUMNS, "expected_price", "pct_drop", "message"], ALERT_SCHEMA)


def latest_quote_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "latest-quotes")
    table = os.path.join(folder, "current_prices")
    drain(topic.upsert_latest(streams.topic_stream(spark, root), table, checkpoint,
                              spread=_few_files(spark, root)))
    return VersionedTable(table).read(spark, topic.LATEST_SCHEMA)


def hourly_snapshots(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "hourly-snapshots")
    table = os.path.join(folder, "snapshots")
    drain(topic.upsert_snapshots(streams.topic_stream(spark, root), table, checkpoint,
                                 spread=_few_files(spark, root)))
    return DateVersionedTable(table).read(spark, topic.SNAPSHOT_SCHEMA).drop("day")


def append_daily_bar_files(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "append-bar-files")
    table, quarantine = os.path.join(folder, "bars"), os.path.join(folder, "quarantine")
    drain(arrivals.append_bar_files(streams.upload_stream(spark, root, max_files=1), table, quarantine, checkpoint))
    return _read_batches(spark, table, BAR_ROW_COLUMNS, BAR_ROW_SCHEMA)


def append_json_rows_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "append-json-files")
    table, quarantine = os.path.join(folder, "bars"), os.path.join(folder, "quarantine")
    drain(arrivals.append_json_files(streams.upload_stream(spark, root, max_files=1), table, quarantine, checkpoint))
    return _read_batches(spark, table, BAR_ROW_COLUMNS, BAR_ROW_SCHEMA)


def replace_screen_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "replace-screen")
    table, quarantine = os.path.join(folder, "screen"), os.path.join(folder, "quarantine")
    drain(arrivals.replace_screen(streams.upload_stream(spark, root, max_files=1), table, quarantine, checkpoint))
    return (VersionedTable(table).read(spark, arrivals.SCREEN_TABLE_SCHEMA)
            .select("ticker", "close", "date", "ma5", "file_id"))


def publish_board_quotes(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "publish-quotes")
    topic_path = os.path.join(folder, "topic")
    drain(board.publish_quotes(streams.board_stream(spark, root), tables.watchlist(spark, root),
                               topic_path, checkpoint))
    return spark.read.schema("poll_id BIGINT, ticker STRING, value STRING").parquet(topic_path)


def quote_monitor(spark: SparkSession, root: str) -> DataFrame:
    folder, checkpoint = _run(spark, "quote-monitor")
    quotes_path, topic_path, outbox = (os.path.join(folder, n) for n in ("quotes", "topic", "outbox"))
    drain(board.monitor_quotes(streams.board_stream(spark, root), tables.watchlist(spark, root),
                               quotes_path, topic_path, outbox, checkpoint))
    return _read_batches(spark, outbox, ["ticker", "price", "time", "expected_price", "pct_drop", "message"],
                         "ticker STRING, price BIGINT, time TIMESTAMP_NTZ, expected_price BIGINT, "
                         "pct_drop DOUBLE, message STRING")
