"""The coded screen as a table that each landing updates, with a record of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import upkeep
from tickerflow.session import prepare, run_folder
from tickerflow.sources import tables
from tickerflow.sources.versioned import VersionedTable


def update_screen(feed: DataFrame, listing: DataFrame, path: str) -> None:
    """Take every landing that is later than the last one taken into the screen kept at ``path``.

    A landing is taken as a whole, so run this when it is complete.  Taking one in again reads
    nothing and changes nothing.  The new state and its changes are committed together; a run
    that stopped before is repeated.  Tickers listed later count from the next landing on.
    """
    table = VersionedTable(path)
    state = table.read(feed.sparkSession, upkeep.STATE_SCHEMA)
    taken = state.agg(F.max("landed_at")).first()[0]
    arriving = feed if taken is None else feed.where(F.col("landed_at") > F.lit(taken))
    if not arriving.isEmpty():
        table.replace_next(upkeep.take_landings(state, arriving, listing))


def read_screen(spark: SparkSession, path: str) -> DataFrame:
    """The screen's current result."""
    return upkeep.screen_rows(VersionedTable(path).read(spark, upkeep.STATE_SCHEMA))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """What each landing so far changed in the result; scans no column but the changes."""
    table = VersionedTable(path)
    current = table.current_version(spark)
    if current is None:
        return upkeep.screen_changes(table.read(spark, upkeep.STATE_SCHEMA))
    versions = spark.read.schema(f"{upkeep.STATE_SCHEMA}, v BIGINT").parquet(path)
    return upkeep.screen_changes(versions.where(F.col("v") <= current))


def incremental_screen(spark: SparkSession, root: str) -> DataFrame:
    """Take the whole feed into a new screen table; return what each landing changed."""
    prepare(spark)
    path = run_folder(spark, "kept-screen")
    update_screen(tables.feed(spark, root), tables.listing(spark, root), path)
    return read_changes(spark, path)
