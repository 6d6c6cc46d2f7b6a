"""Streaming sources: the quote topic, landed uploads and the price board.

In production the topic comes from a message broker and uploads from a
bucket; here each is a folder of Parquet files with the table's schema,
read as a file stream.  ``max_files`` bounds the files per micro-batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.sources.tables import table_path

QUOTE_MESSAGE_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, ordering_key STRING, data STRING"
LANDED_FILE_SCHEMA = "file_id BIGINT, bucket STRING, file_name STRING, modified_at TIMESTAMP, content STRING"
BOARD_SCHEMA = ("poll_id BIGINT, polled_at TIMESTAMP, ticker STRING, price BIGINT, ref_price BIGINT, "
                "ceiling_price BIGINT, floor_price BIGINT, total_volume BIGINT")


def stream_path(path: str) -> str:
    """A glob naming ``path`` itself, so that a table stored as one file or as a
    folder of part files can both be read as a file stream."""
    return path[:-1] + "[" + path[-1] + "]"


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a table file or folder) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def topic_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return parquet_stream(spark, table_path(root, "quote_messages"), QUOTE_MESSAGE_SCHEMA, max_files)


def upload_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return parquet_stream(spark, table_path(root, "landed_files"), LANDED_FILE_SCHEMA, max_files)


def board_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return parquet_stream(spark, table_path(root, "board_polls"), BOARD_SCHEMA, max_files)


def bucket_stream(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """Uploads dropped into a bucket folder, one row per file with its whole text.

    ``file_name`` is the object path below ``folder``; ``file_id`` is derived from path
    and modification time, so a re-upload under the same name is a new upload.  Uploads
    are never deleted here: Spark's own clean-up removes every file that a stream has
    read, also those that failed to load or that another loader takes.
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True))
    raw = reader.load(folder)
    tail = folder.split("://", 1)[-1].rstrip("/")
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, re.escape(tail) + r"/(.*)$", 1)
    mtime = F.col("_metadata.file_modification_time")
    return raw.select(F.xxhash64(path, mtime).alias("file_id"), F.lit(bucket).alias("bucket"),
                      name.alias("file_name"), mtime.alias("modified_at"), F.col("value").alias("content"))
