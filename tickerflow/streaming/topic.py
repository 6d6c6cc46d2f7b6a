"""Streams over the quote topic: ingestion, alerts, current prices and hourly snapshots."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.operators import quotes as q
from tickerflow.sources.sinks import by_day
from tickerflow.sources.versioned import DateVersionedTable, VersionedTable
from tickerflow.streaming.runner import query_id, start_batches

LATEST_SCHEMA = "ticker STRING, time TIMESTAMP_NTZ, price BIGINT, message_id BIGINT"
SNAPSHOT_SCHEMA = "ticker STRING, hour_start TIMESTAMP_NTZ, time TIMESTAMP_NTZ, price BIGINT"


def by_message(messages: DataFrame) -> DataFrame:
    """Spread a message stream evenly over the shuffle partitions before decoding.

    Round-robin, so that the costly decode runs on all partitions even when
    one message is redelivered many times; the de-duplication that follows
    then shuffles only the narrow decoded rows by ``message_id``.
    """
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return messages.repartition(partitions)


def _write_new(rows: DataFrame, tables: dict[str, DataFrame], batch: DataFrame, batch_id: int) -> None:
    """Append the rows of messages that no earlier batch stored.

    ``tables`` maps each table's path to the part of ``rows`` that it takes.  A
    redelivered message repeats its publish time, so only the stored ids of the
    batch's publish days count, however late a message is.  Tables are laid out by
    publish day, then query and batch: only the folders of those days are listed and
    read.  The batch's own rows don't count, because a replay writes them again.
    """
    days = sorted(str(r.day) for r in rows.select("day").distinct().collect())
    query = query_id(batch)
    for path, own in tables.items():
        try:
            stored = (batch.sparkSession.read.schema("message_id BIGINT, day DATE, query STRING, batch BIGINT")
                      .option("basePath", path).parquet(f"{path}/day={{{','.join(days)}}}"))
            earlier = stored.where((F.col("query") != query) | (F.col("batch") != batch_id))
            own = own.join(earlier.select("message_id"), "message_id", "left_anti").select(*own.columns)
        except AnalysisException as error:  # no earlier batch has these days
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        (by_day(own.withColumns({"query": F.lit(query), "batch": F.lit(batch_id).cast("long")})).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "query", "batch").parquet(path))


def _distinct_decoded(batch: DataFrame) -> DataFrame:
    """A batch's messages decoded, each once; ``raw`` keeps the payload of rejects only."""
    decoded = q.decode(q.spread(batch.withColumn("raw", F.col("data"))), ("publish_time", "raw"))
    raw = F.when(F.col("reason").isNotNull(), F.col("raw"))
    return decoded.withColumns({"raw": raw, "day": F.to_date("publish_time")}).distinct()


def ingest_quotes(messages: DataFrame, quote_table: str, reject_table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append good quotes to ``quote_table`` and rejects (raw data and reason) to ``reject_table``.

    Every message is stored once, however late its first delivery.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _distinct_decoded(batch).persist()
        _write_new(rows, {
            quote_table: rows.where("reason IS NULL").select(*q.QUOTE_COLUMNS, "day"),
            reject_table: rows.where("reason IS NOT NULL").select(
                "message_id", "publish_time", F.col("raw").alias("data"), "reason", "day"),
        }, batch, batch_id)
        rows.unpersist()

    return start_batches(messages, handle, checkpoint, available_now, "ingest_quotes")


def stream_alerts(messages: DataFrame, watchlist: DataFrame, outbox: str, checkpoint: str,
                  threshold: float = q.ALERT_THRESHOLD, available_now: bool = True) -> StreamingQuery:
    """Append one alert per breaching good quote to ``outbox`` (no cool-down), however late it arrives."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        good = _distinct_decoded(batch).where("reason IS NULL").select(*q.QUOTE_COLUMNS, "day")
        alerting = q.alerts(q.with_expected(good, watchlist), threshold).persist()
        _write_new(alerting, {outbox: alerting}, batch, batch_id)
        alerting.unpersist()

    return start_batches(messages, handle, checkpoint, available_now, "stream_alerts")


def _good_quotes(messages: DataFrame, spread: bool = False) -> DataFrame:
    """Good quotes of a stream, redeliveries kept (the callers' merges are idempotent).

    ``spread`` hash-partitions the stream first, for sources split into
    fewer files than cores.
    """
    source = by_message(messages) if spread else messages
    return q.decode(source).where(F.col("reason").isNull()).select(*q.QUOTE_COLUMNS)


def upsert_latest(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                  spread: bool = False) -> StreamingQuery:
    """Keep ``table`` holding each ticker's latest quote, merged batch by batch.

    The merge keeps the greatest (time, message_id) per ticker, so late and
    redelivered messages are harmless and replays are idempotent.
    """
    target = VersionedTable(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = target.read(spark, LATEST_SCHEMA)
        merged = q.latest_per_ticker(current.unionByName(q.latest_per_ticker(batch)))
        target.replace(merged, batch_id, query_id(batch))

    return start_batches(_good_quotes(messages, spread), handle, checkpoint, available_now, "latest_quotes")


def upsert_snapshots(messages: DataFrame, table: str, checkpoint: str,
                     hours: tuple[int, int] = (10, 15), available_now: bool = True,
                     spread: bool = False) -> StreamingQuery:
    """Keep ``table`` holding the first quote of every ticker and session hour.

    The table is replaced day by day (:class:`DateVersionedTable`): a batch
    merges only with the stored rows of the local days it brings quotes for,
    so its cost follows the batch, not the table.  The merge keeps the
    earliest (time, price) per ticker and hour, so late quotes of any age
    still count, and replays are idempotent.
    """
    target = DateVersionedTable(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = q.hourly_snapshots(batch, hours).withColumn("day", F.to_date("hour_start")).persist()
        days = [r.day for r in fresh.select("day").distinct().collect()]
        current = target.read(spark, SNAPSHOT_SCHEMA, days)
        both = current.unionByName(fresh)
        first = F.min(F.struct("time", "price")).alias("_f")
        merged = (both.groupBy("ticker", "hour_start", "day").agg(first)
                  .select("ticker", "hour_start", F.col("_f.time").alias("time"), F.col("_f.price").alias("price"),
                          "day"))
        target.replace_parts(merged, batch_id, days, query_id(batch))
        fresh.unpersist()

    return start_batches(_good_quotes(messages, spread), handle, checkpoint, available_now, "hourly_snapshots")
