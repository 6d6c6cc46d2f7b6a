"""Starting and draining streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query that a micro-batch belongs to; its checkpoint keeps it."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_folder(table: str, batch: DataFrame, batch_id: int) -> str:
    """The folder of one micro-batch's output inside ``table``.

    Batch numbers start again with every new checkpoint, so the folder also
    names the query, whose id the checkpoint keeps: a replay overwrites its own
    batch, and a new checkpoint never overwrites an older one's.
    """
    return f"{table.rstrip('/')}/query={query_id(batch)}/batch={batch_id:012d}"


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch with a checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                available_now: bool = True) -> StreamingQuery:
    """Append a stream to ``path`` with Spark's exactly-once file sink."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
