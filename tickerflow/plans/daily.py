"""The daily bar pipeline: backfill, day landing and the weekday refresh.

Tables live under an output folder:

``landing/day=YYYY-MM-DD``  headed seven-column CSV, one folder per trading day
``history/day=YYYY-MM-DD``  Parquet bar history, partitioned by trading day
``errors/run_date=...``     error ledger of each ingest run
``repairs``                 holes of the history, with the uploaded bars that fill them
``open_holes``              the holes that no upload fills
``screen``                  the coded screen result, replaced atomically per run
``screen_csv``              the same result as one headed CSV file

Every write replaces the days it covers: those with rows by dynamic partition
overwrite, those that lost all their rows by an empty partition.  Rerunning a day
leaves the tables as a single run would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import feed as feed_ops
from tickerflow.operators import loads, quality, repair, screens
from tickerflow.session import prepare, run_folder
from tickerflow.sources import sinks, tables
from tickerflow.sources.files import read_bars, register_views
from tickerflow.sources.tables import BAR_COLUMNS
from tickerflow.sources.versioned import VersionedTable

BAR_SCHEMA = "time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, ticker STRING"
#: The file that seeds the history; daily files follow it.
BACKFILL_FILE = "one_year_data/bars_1y.csv"
SCREEN_SCHEMA = "ticker STRING, close BIGINT, date STRING, ma5 DOUBLE"


def write_history(bars: DataFrame, path: str, covers: tuple | None = None) -> None:
    """Write bars into the history table, replacing the days they hold and the range they cover."""
    sinks.write_days(bars, path, "parquet", covers)


def read_history(spark: SparkSession, path: str, end=None) -> DataFrame:
    """History bars, optionally up to ``end`` (pruned to the day partitions needed)."""
    df = spark.read.schema(BAR_SCHEMA + ", day DATE").parquet(path)
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end).cast("date"))
    return df.select(*BAR_COLUMNS)


def write_errors(errors: DataFrame, path: str, run_label: str) -> None:
    """Replace one run's error ledger, also by an empty one."""
    sinks.write_table(errors, os.path.join(path, f"run_date={run_label}"))


def backfill(feed: DataFrame, listing: DataFrame, out: str, start=None, end=None) -> DataFrame:
    """Seed ``out/history`` with current bars of listed tickers in ``[start, end]``,
    and write the ingest error ledger for the same range."""
    raw = feed_ops.between_days(feed, start, end)
    current = feed_ops.current_bars(raw)
    history = feed_ops.listed(current, listing).select(*BAR_COLUMNS)
    write_history(history, os.path.join(out, "history"), (start, end))
    label = f"{start or 'all'}_{end or 'all'}"
    write_errors(quality.ingest_errors(current, listing, start, end), os.path.join(out, "errors"), label)
    return read_history(feed.sparkSession, os.path.join(out, "history"))


def latest_landing_rows(feed: DataFrame, listing: DataFrame, start=None, end=None) -> DataFrame:
    """Per day, all feed rows of the day's latest landing (exact repeats kept), listed tickers only.

    The latest landing per day is an aggregate with one row per day, joined
    back on (time, landed_at); that side is bounded by the calendar.
    """
    raw = feed_ops.between_days(feed, start, end)
    latest = raw.groupBy("time").agg(F.max("landed_at").alias("landed_at"))
    rows = raw.join(latest, ["time", "landed_at"], "left_semi")
    return feed_ops.listed(rows, listing).select(*BAR_COLUMNS)


def land_days(feed: DataFrame, listing: DataFrame, landing: str, start=None, end=None) -> DataFrame:
    """Land each day in range as a headed CSV folder, replacing only those days."""
    sinks.land_days(latest_landing_rows(feed, listing, start, end), landing, (start, end))
    return read_landing(feed.sparkSession, landing, start, end)


def read_landing(spark: SparkSession, landing: str, start=None, end=None) -> DataFrame:
    return feed_ops.between_days(read_bars(spark, landing), start, end)


def refresh(feed: DataFrame, listing: DataFrame, run_date, out: str) -> DataFrame:
    """The weekday job for ``run_date``: land the day, add it to history, log
    listed tickers without a bar, rerun the coded screen over all history up
    to ``run_date`` and replace the result table and its CSV copy."""
    spark = feed.sparkSession
    day_feed = feed_ops.between_days(feed, run_date, run_date)
    current = feed_ops.current_bars(day_feed)
    day_bars = feed_ops.listed(current, listing).select(*BAR_COLUMNS).persist()
    sinks.land_days(day_bars, os.path.join(out, "landing"), (run_date, run_date))
    write_history(day_bars, os.path.join(out, "history"), (run_date, run_date))
    write_errors(quality.ingest_errors(current, listing, run_date, run_date), os.path.join(out, "errors"),
                 str(run_date))
    day_bars.unpersist()
    screen = screens.stability_screen(read_history(spark, os.path.join(out, "history"), run_date))
    table = VersionedTable(os.path.join(out, "screen"))
    table.replace_next(screen)
    result = table.read(spark, SCREEN_SCHEMA)
    sinks.write_snapshot(result, os.path.join(out, "screen_csv"), files=1)
    return result


def history_backfill(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Seed a history table from the feed (default: the whole calendar) and return it."""
    prepare(spark)
    out = run_folder(spark, "backfill")
    return backfill(tables.feed(spark, root), tables.listing(spark, root), out, start, end)


def land_bar_days(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Land every day in ``[start, end]`` (default: all) and read the landing back."""
    prepare(spark)
    out = run_folder(spark, "landing")
    return land_days(tables.feed(spark, root), tables.listing(spark, root), out, start, end)


def daily_refresh(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Backfill history before ``run_date`` (default: the latest feed day), then run that day's refresh."""
    prepare(spark)
    feed, listing = tables.feed(spark, root), tables.listing(spark, root)
    if run_date is None:
        run_date = feed.agg(F.max("time")).first()[0]
    out = run_folder(spark, "daily")
    before = feed.where(F.col("time") < F.lit(run_date).cast("date"))
    write_history(feed_ops.history(before, listing), os.path.join(out, "history"))
    return refresh(feed, listing, run_date, out)


def screen_files(backfill: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """The coded screen over bar files as they arrived: a backfill and every upload since.

    ``backfill`` has the bar columns and ``landed_at``.  Good lines of uploads within
    their budget land as headed CSV under ``out/uploads``, refused uploads are listed in
    ``out/refused``, both sources make up the view ``arrived_bars``, and the result
    replaces the table ``out/screen``.
    """
    spark = files.sparkSession
    uploads = loads.daily_bar_files(files)
    rows, verdicts = loads.passing_bar_rows(uploads)
    sinks.write_table(verdicts.where(~F.col("loads")).join(uploads.select("file_id", "file_name"), "file_id"),
                      os.path.join(out, "refused"))
    landing = os.path.join(out, "uploads")
    rows.hint("rebalance", "file_id").write.options(**sinks.CSV_AS_IS).partitionBy("file_id").csv(landing)
    landed = (spark.read.options(**sinks.CSV_AS_IS).schema(f"{BAR_SCHEMA}, file_id BIGINT").csv(landing)
              .join(uploads.select("file_id", F.col("modified_at").alias("landed_at")), "file_id"))
    columns = [*BAR_COLUMNS, "landed_at"]
    register_views(spark, arrived_bars=backfill.select(*columns).unionByName(landed.select(*columns)))
    bars = feed_ops.current_bars(spark.sql("SELECT time, ticker, close, landed_at FROM arrived_bars"))
    table = VersionedTable(os.path.join(out, "screen"))
    table.replace_next(screens.stability_screen(bars))
    return table.read(spark, SCREEN_SCHEMA)


def screen_uploaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Screen the one-year backfill file together with every daily bar CSV uploaded since."""
    prepare(spark)
    backfill = tables.feed(spark, root).where(F.col("source_file") == BACKFILL_FILE)
    return screen_files(backfill, tables.landed_files(spark, root), run_folder(spark, "screen-files"))


def repair_history(current: DataFrame, listing: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Fill holes of ``out/history`` from uploaded files, and list the open ones in ``out/open_holes``.

    Holes are found in ``current``, the feed's bars, so a rerun finds and writes the same bars again.
    Only days with a filled hole are rewritten; their complete bars stay.
    """
    spark = current.sparkSession
    sinks.write_table(repair.repaired_holes(current, listing, files), os.path.join(out, "repairs"))
    holes = spark.read.parquet(os.path.join(out, "repairs"))
    sinks.write_table(holes.where("file_id IS NULL").select("ticker", "time", "hole"), os.path.join(out, "open_holes"))
    filled = holes.where("file_id IS NOT NULL")
    days = [r.time for r in filled.select("time").distinct().collect()]
    if days:
        history = os.path.join(out, "history")
        stored = spark.read.schema(BAR_SCHEMA + ", day DATE").parquet(history).where(F.col("day").isin(days))
        kept = stored.select(*BAR_COLUMNS).join(filled, ["ticker", "time"], "left_anti")
        write_history(kept.unionByName(filled.select(*BAR_COLUMNS)), history)
    return holes


def repair_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seed a history table from the feed, then fill its holes from the files uploaded since."""
    prepare(spark)
    out = run_folder(spark, "repair")
    listing = tables.listing(spark, root)
    current = feed_ops.current_bars(tables.feed(spark, root)).select(*BAR_COLUMNS)
    write_history(feed_ops.listed(current, listing), os.path.join(out, "history"))
    return repair_history(current, listing, tables.landed_files(spark, root), out)


def audit_bars(current: DataFrame, listing: DataFrame, quarantine: str, clean: str) -> DataFrame:
    """Split current bars into a quarantine table (with their broken rules) and a clean table."""
    ruled = quality.quality_rules(current, listing).persist()
    sinks.write_table(ruled.where(F.size("rules") > 0), quarantine)
    sinks.write_table(ruled.where(F.size("rules") == 0).drop("rules"), clean)
    ruled.unpersist()
    spark = current.sparkSession
    return spark.read.parquet(quarantine).select("ticker", "time", F.explode("rules").alias("rule"))


def bar_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the audit into fresh quarantine and clean tables; return one row per bar and broken rule."""
    prepare(spark)
    out = run_folder(spark, "audit")
    current = feed_ops.current_bars(tables.feed(spark, root))
    return audit_bars(current, tables.listing(spark, root), os.path.join(out, "quarantine"),
                      os.path.join(out, "clean"))
