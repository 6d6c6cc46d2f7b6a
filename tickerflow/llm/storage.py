"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import run_folder

#: Spark's setting to remove a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage at a point where a lost executor costs nothing: later
    reads go to the shared folder, not to shuffle files on the lost machine.  Those
    files are freed as soon as the table is written.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of at most so many rows, so that a task holds few long texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def without(documents: DataFrame, dropped: DataFrame, most_broadcast: int = 2_000_000) -> DataFrame:
    """``documents`` less those whose doc_id is in the one column of ``dropped``.

    Up to ``most_broadcast`` ids (about 50 MB) are broadcast and the texts stay
    where they are; more are joined by a shuffle.  Rows without a doc_id stay, and rows that
    share one stay or go together.
    """
    ids = stored(dropped.toDF("doc_id").distinct(), "dropped-ids")
    if ids.count() <= most_broadcast:
        ids = F.broadcast(ids)
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")  # keeps the columns as they are
