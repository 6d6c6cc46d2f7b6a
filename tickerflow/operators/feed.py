"""Resolving the landed vendor feed into bar history.

The feed (``daily_bars``) carries one row per ticker-day per landing: a day
file can land again later (a rerun, sometimes with revised prices), rows can
repeat exactly and files can land days late.  The *current* bar of a
ticker-day is the row of its latest landing; among rows of that landing the
greatest close wins, NULL lowest.

Physical plan: resolution is an aggregate by ``(ticker, time)`` that keeps
the greatest row under the resolution order (``max`` over a struct led by
``landed_at`` and ``close``).  It combines map-side, so exact repeats and
reruns of a ticker-day collapse inside each map task before the exchange:
a group of copies, however large, sends at most one row per map task.
Everything downstream (previous close, moving averages, screens) is per
ticker in time order; those windows share one exchange on ``ticker`` and one
sort, and see exactly one row per ticker-day, so a window partition is
bounded by the calendar (about 250 rows a year), not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.sources.tables import BAR_COLUMNS


#: Tie-breaks after the latest landing and the greatest close.  Only the
#: columns a job keeps take part, so narrow jobs scan and shuffle less.
_TIE_BREAKS = ["volume", "open", "high", "low", "source_file"]


def resolution_key(columns: list[str]) -> list[str]:
    """Columns in the order that decides the current row: greatest first, NULL lowest.

    The latest ``landed_at`` wins, then the greatest ``close``, then the
    tie-breaks; any other column follows, so the choice never depends on
    input order.
    """
    lead = [c for c in ["landed_at", "close", *_TIE_BREAKS] if c in columns]
    return lead + [c for c in columns if c not in lead and c not in ("ticker", "time")]


def by_ticker_in_time() -> Window:
    """The per-ticker, time-ordered window every indicator uses."""
    return Window.partitionBy("ticker").orderBy("time")


def listed(frame: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows whose ticker equals a listed ticker exactly (case and spaces count).

    A left semi join never multiplies rows.  The planner broadcasts the
    listing only when its measured size is under the broadcast threshold;
    otherwise it is a shuffled semi join on ``ticker``, where adaptive
    execution splits a skewed ticker's partition.
    """
    return frame.join(listing.select("ticker"), on="ticker", how="left_semi").select(*frame.columns)


def current_bars(feed: DataFrame) -> DataFrame:
    """One current row per (ticker, time), all input columns kept.

    Ties within a landing keep the greatest close (NULL lowest); exact
    repeats count once.  ``max`` over a struct orders NULL below every value,
    which is the "NULL lowest" rule for every field at once.
    """
    key = resolution_key(feed.columns)
    best = F.max(F.struct(*[F.col(c) for c in key])).alias("_best")
    return (feed.groupBy("ticker", "time").agg(best)
            .select(*[F.col(c) if c in ("ticker", "time") else F.col(f"_best.{c}").alias(c) for c in feed.columns]))


def merge_landing(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Current bars once the feed rows ``arriving`` land on top of ``current``.

    Resolution keeps the greatest row of each (ticker, time) under one
    order, so resolving the union of the current bars and the new rows
    equals resolving every landing ever made: a later landing replaces the
    bar it revises and an earlier or equal one changes nothing.
    """
    return current_bars(current.unionByName(arriving.select(*current.columns)))


def history(feed: DataFrame, listing: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current bars of listed tickers: the bar history every screen reads.

    ``columns`` narrows the result (``time``, ``ticker`` and ``close`` are
    always kept); the feed is narrowed before resolution, so Parquet reads
    and the exchange carry only those columns.
    """
    keep = BAR_COLUMNS if columns is None else [c for c in BAR_COLUMNS if c in {"time", "ticker", "close", *columns}]
    narrow = feed.select(*keep, "landed_at")
    return current_bars(listed(narrow, listing)).select(*keep)


def between_days(frame: DataFrame, start=None, end=None, column: str = "time") -> DataFrame:
    """Inclusive date-range filter; a bound of ``None`` leaves that side open.

    Applied to the scan, it reaches Parquet as a pushed filter.
    """
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return frame.where(cond)
