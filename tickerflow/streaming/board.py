"""The hourly quote monitor as a stream over price-board polls.

Each micro-batch of board rows is stamped with local time, reduced to the
watched tickers, and then (1) appended to the quote table, (2) published as
one JSON message per watched quote, alerting or not, and (3) its drops of
10% or more are appended to the alert outbox.  All three outputs of a batch
are keyed by its batch id, so a restart neither repeats nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions.messages import encode_message, quote_json
from tickerflow.operators import board as board_ops
from tickerflow.operators import quotes as q
from tickerflow.streaming.runner import batch_folder, start_batches, start_files


def monitor_quotes(board: DataFrame, watchlist: DataFrame, quote_table: str, topic: str, outbox: str,
                   checkpoint: str, threshold: float = q.ALERT_THRESHOLD,
                   available_now: bool = True) -> StreamingQuery:
    priced = board_ops.priced_board(board, watchlist)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select("poll_id", *q.QUOTE_COLUMNS[1:]).write.mode("overwrite").parquet(batch_folder(quote_table, batch, batch_id))
        value = quote_json(F.col("ticker"), F.col("price"), F.col("time"))
        (batch.select("poll_id", "ticker", value.alias("value"))
         .withColumn("data", encode_message(F.col("value")))
         .write.mode("overwrite").parquet(batch_folder(topic, batch, batch_id)))
        (q.alerts(batch, threshold)
         .select("poll_id", "ticker", "price", "time", "expected_price", "pct_drop", "message")
         .write.mode("overwrite").parquet(batch_folder(outbox, batch, batch_id)))
        batch.unpersist()

    return start_batches(priced, handle, checkpoint, available_now, "quote_monitor")


def publish_quotes(board: DataFrame, watchlist: DataFrame, topic: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Publish each watched board row as one JSON quote message (exactly-once file sink)."""
    values = board_ops.publish_values(board, watchlist).withColumn("data", encode_message(F.col("value")))
    return start_files(values, topic, checkpoint, available_now=available_now)
