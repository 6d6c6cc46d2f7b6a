"""Parquet tables that are replaced atomically.

A new version is written to its own folder ``v=<n>`` and becomes current
only when ``n`` is appended to the table's commit log (``_commits``, itself a
small Parquet table).  Readers take the greatest committed version, so they
see either the old or the new contents, never a half-written folder; a
rerun of version ``n`` after a crash overwrites the uncommitted folder.
Each commit also records its writer and that writer's batch number.  A batch at or
below the writer's last committed one is a replay and changes nothing; a writer with
a new checkpoint, whose batches start at 0 again, goes on from the current version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _next_version(log: DataFrame | None, writer: str, batch: int) -> int | None:
    """The version that a writer's batch makes, or None if that batch is committed already."""
    if log is None:
        return 0
    last, own = log.agg(F.max("version"), F.max(F.when(F.col("writer") == writer, F.col("batch")))).first()
    if own is not None and own >= batch:
        return None
    return 0 if last is None else last + 1


class VersionedTable:
    LOG = "version BIGINT, writer STRING, batch BIGINT"

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.path}/_commits"

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def _log(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(self.LOG).parquet(self.log_path)
        except AnalysisException:
            return None

    def current_version(self, spark: SparkSession) -> int | None:
        log = self._log(spark)
        return None if log is None else log.agg(F.max("version")).first()[0]

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The committed contents, or an empty frame of ``schema`` before the first commit."""
        version = self.current_version(spark)
        if version is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.version_path(version))

    def replace(self, df: DataFrame, batch: int, writer: str = "") -> None:
        """Write ``df`` as the next version and commit it, unless the writer's batch is a replay."""
        spark = df.sparkSession
        version = _next_version(self._log(spark), writer, batch)
        if version is not None:
            self._commit(df, version, batch, writer)

    def replace_next(self, df: DataFrame) -> int:
        """Commit ``df`` as the version after the current one; returns that version."""
        current = self.current_version(df.sparkSession)
        version = 0 if current is None else current + 1
        self._commit(df, version, version, "")
        return version

    def _commit(self, df: DataFrame, version: int, batch: int, writer: str) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))
        df.sparkSession.createDataFrame([(version, writer, batch)], self.LOG).write.mode("append").parquet(self.log_path)


class DateVersionedTable:
    """A table replaced date partition by date partition, with a commit log.

    Rows carry a DATE partition column (``column``, by default ``day``; a
    month start works as well).  A write of version ``n`` holds only the
    partitions it replaces, written under ``v=<n>`` partitioned by that
    column; it becomes current when its ``(version, partition)`` rows are
    appended to ``_commits``.  A reader takes, per partition, the greatest
    committed version.  So a merge touches only the partitions a batch
    brings, readers never see a half-written partition, and a rerun of an
    uncommitted version overwrites its own folder.  The commit log has one
    row per partition and version; the partition list read from it is
    bounded by the calendar.
    """

    LOG = "version BIGINT, part DATE, writer STRING, batch BIGINT"

    def __init__(self, path: str, column: str = "day"):
        self.path = path.rstrip("/")
        self.column = column

    @property
    def log_path(self) -> str:
        return f"{self.path}/_commits"

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def _log(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(self.LOG).parquet(self.log_path)
        except AnalysisException:
            return None

    def current_parts(self, spark: SparkSession, parts=None) -> list[tuple]:
        """``(partition, version)`` of the current version of every partition (or of ``parts``)."""
        log = self._log(spark)
        if log is None:
            return []
        if parts is not None:
            log = log.where(F.col("part").isin(list(parts)))
        return [(r.part, r.version) for r in log.groupBy("part").agg(F.max("version").alias("version")).collect()]

    def read(self, spark: SparkSession, schema: str, parts=None) -> DataFrame:
        """Committed rows (of partitions ``parts`` only, if given), with the partition column."""
        current = self.current_parts(spark, parts)
        full = f"{schema}, {self.column} DATE"
        if not current:
            return spark.createDataFrame([], full)
        paths = [f"{self.version_path(v)}/{self.column}={d.isoformat()}" for d, v in current]
        return (spark.read.schema(f"{full}, v BIGINT").option("basePath", self.path)
                .parquet(*paths).drop("v"))

    def replace_parts(self, df: DataFrame, batch: int, parts=None, writer: str = "") -> None:
        """Write ``df`` as the next version of the partitions it holds, and commit.

        ``parts`` lists those partitions when the caller knows them already;
        otherwise they are read from ``df`` (kept cached for the write).  A
        batch at or below the writer's last committed one is skipped.
        """
        spark = df.sparkSession
        version = _next_version(self._log(spark), writer, batch)
        if version is None:
            return
        staged = df if parts is not None else df.persist()
        if parts is None:
            parts = [r[0] for r in staged.select(self.column).distinct().collect()]
        if parts:
            (staged.hint("rebalance", self.column).write.mode("overwrite").partitionBy(self.column)
             .parquet(self.version_path(version)))
            (spark.createDataFrame([(version, d, writer, batch) for d in parts], self.LOG)
             .coalesce(1).write.mode("append").parquet(self.log_path))
        if staged is not df:
            staged.unpersist()
