"""Bar CSV scans and named views for SQL over bars.

Daily bar files are headed seven-column CSV (``time,open,high,low,close,
volume,ticker``): the one-year backfill file, one file per day, or the
``day=...`` folders the landing sink writes.  :func:`read_bars` reads any mix
of files, folders and globs in one scan.  The explicit schema is the
default; inference is an opt-in because it costs an extra pass over the
files and guesses types per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.sources.sinks import CSV_AS_IS
from tickerflow.sources.tables import BAR_COLUMNS

BAR_SCHEMA = "time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, ticker STRING"


def read_bars(spark: SparkSession, paths: str | list[str], infer: bool = False) -> DataFrame:
    """Bars from headed CSV files, folders or globs (folders are read recursively).

    Several paths are one scan, so history plus daily increments is a bag
    union: a day present in two inputs appears twice.  Lines that do not fit
    the schema give NULL fields (the reader's permissive mode).
    """
    reader = spark.read.options(**CSV_AS_IS).option("recursiveFileLookup", True)
    reader = reader.option("inferSchema", True) if infer else reader.schema(BAR_SCHEMA)
    df = reader.csv(paths if isinstance(paths, list) else [paths])
    return df.select(*BAR_COLUMNS)


def register_views(spark: SparkSession, **frames: DataFrame) -> SparkSession:
    """Register each frame as a temporary view under its keyword name, for ``spark.sql``."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark
