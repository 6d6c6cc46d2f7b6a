"""Loads triggered by uploads: append bar files, append JSON dumps, replace the screen.

Each micro-batch holds the uploads that arrived since the last one.  Budgets
are decided per file by an aggregate on ``file_id``; a failing file
contributes nothing and is written, with its bad-record count, to a
quarantine table so that it never blocks the stream.

Uploads are not deleted once they have loaded: this library removes nothing that
it did not make.  Appending loads can write a ``loaded`` list of the files whose rows
are stored; only those are safe to delete, by whoever owns the bucket.  Files that
failed, or that no loader takes, are never on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions.records import SCREEN_FIELDS
from tickerflow.operators import loads
from tickerflow.sources.versioned import VersionedTable
from tickerflow.streaming.runner import batch_folder, start_batches

#: Names the file a screen table came from; kept apart, because that file may have no rows.
SCREEN_SOURCE_SCHEMA = "modified_at TIMESTAMP, file_id BIGINT"
SCREEN_TABLE_SCHEMA = "ticker STRING, close BIGINT, date STRING, ma5 DOUBLE, file_id BIGINT, modified_at TIMESTAMP"


def _append_handler(select_files, passing, table: str, quarantine: str, loaded: str | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = select_files(batch).persist()
        rows, verdicts = passing(files)
        verdicts = verdicts.persist()
        rows.write.mode("overwrite").parquet(batch_folder(table, batch, batch_id))
        named = (verdicts.join(files.select("file_id", "bucket", "file_name", "modified_at"), "file_id")
                 .select("file_id", "bucket", "file_name", "modified_at", "good", "bad", "loads"))
        named.where("NOT loads").drop("bucket", "loads").write.mode("overwrite").parquet(batch_folder(quarantine, batch, batch_id))
        if loaded:  # last, when the rows are safe
            named.where("loads").drop("loads").write.mode("overwrite").parquet(batch_folder(loaded, batch, batch_id))
        verdicts.unpersist()
        files.unpersist()
    return handle


def append_bar_files(uploads: DataFrame, table: str, quarantine: str, checkpoint: str, budget: int = loads.BUDGETS["daily_csv"],
                     available_now: bool = True, loaded: str | None = None) -> StreamingQuery:
    """Append the good lines of each arriving daily bar CSV, within ``budget`` bad lines per file."""
    handler = _append_handler(loads.daily_bar_files, lambda f: loads.passing_bar_rows(f, budget), table, quarantine, loaded)
    return start_batches(uploads, handler, checkpoint, available_now, "append_bar_files")


def append_json_files(uploads: DataFrame, table: str, quarantine: str, checkpoint: str, budget: int = loads.BUDGETS["json_rows"],
                      available_now: bool = True, loaded: str | None = None) -> StreamingQuery:
    """Append the good elements of each arriving ``output.json``, within ``budget`` bad elements."""
    handler = _append_handler(loads.json_row_files, lambda f: loads.passing_json_rows(f, budget), table, quarantine, loaded)
    return start_batches(uploads, handler, checkpoint, available_now, "append_json_files")


def replace_screen(uploads: DataFrame, table: str, quarantine: str, checkpoint: str,
                   budget: int = loads.BUDGETS["screen_csv"], available_now: bool = True) -> StreamingQuery:
    """Replace the screen table with the latest passing screen CSV.

    Files are ordered by ``(modified_at, file_id)``.  Only the last passing
    file of a batch matters, and it replaces the table only if it is later
    than the file the table came from, so a replay never restores an
    earlier file.  The replacement is a new committed version of a
    :class:`VersionedTable`, never a half-written folder.
    """
    target, source = VersionedTable(table), VersionedTable(f"{table.rstrip('/')}_source")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = loads.screen_files(batch).persist()
        rows, verdicts = loads.passing_screen_rows(files, budget)
        stamped = verdicts.join(files.select("file_id", "modified_at"), "file_id")
        (stamped.where(~F.col("loads")).select("file_id", "modified_at", "good", "bad")
         .write.mode("overwrite").parquet(batch_folder(quarantine, batch, batch_id)))
        best = (stamped.where("loads")
                .agg(F.max(F.struct("modified_at", "file_id")).alias("_b")).first()["_b"])
        if best is not None:
            last = source.read(spark, SCREEN_SOURCE_SCHEMA).first()
            if last is None or (best["modified_at"], best["file_id"]) > (last["modified_at"], last["file_id"]):
                chosen = (rows.where(F.col("file_id") == F.lit(best["file_id"]))
                          .select(*SCREEN_FIELDS, "file_id", F.lit(best["modified_at"]).alias("modified_at")))
                # Rows first: if the job stops in between, the replay replaces them by the same file's.
                target.replace_next(chosen)
                source.replace_next(spark.createDataFrame([(best["modified_at"], best["file_id"])], SCREEN_SOURCE_SCHEMA))
        files.unpersist()

    return start_batches(uploads, handle, checkpoint, available_now, "replace_screen")
