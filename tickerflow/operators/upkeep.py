"""Keeping the coded screen current as bars land, instead of screening all history again.

The screen's state is one row per ticker: its bars with their verdicts, and whether it is
excluded.  A landing re-judges only the bars whose average or previous close it can reach:
those it brings, and the few that follow each of them.  Late and revised bars take the same
way as new ones.  A row is bounded by the ticker's trading days, however often they land.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.prices import ratio
from tickerflow.operators.feed import listed

_JUDGED = """excluded BOOLEAN,
    bars ARRAY<STRUCT<time: DATE, close: BIGINT, ma5: DOUBLE, in_band: BOOLEAN, breach: BOOLEAN>>,
    changes ARRAY<STRUCT<landed_micros: BIGINT, time: DATE, change: STRING, close: BIGINT, ma5: DOUBLE>>"""
#: ``changes`` are those of the landings taken in last; ``landed_at`` is the ticker's latest landing.
STATE_SCHEMA = f"ticker STRING, landed_at TIMESTAMP, {_JUDGED}"


def _judge(time, closes: list, prev, band: tuple[int, int], back: timedelta) -> tuple:
    """A bar's row of the state, from the closes its average covers; exact, as the band tests in SQL are."""
    p, q = band
    known = [c for c in closes if c is not None]
    total, count = sum(known), len(known)
    in_band = breach = False
    if count and prev is not None:
        in_band = prev != 0 and abs(total - prev * count) * q <= abs(prev) * count * p
        outside = total * q >= prev * count * (q + p) or total * q <= prev * count * (q - p)
        breach = outside and (time - back).weekday() < 5
    return time, closes[-1], total / count if count else None, in_band, breach


def _shown(bar: tuple | None, excluded: bool) -> tuple | None:
    """What the screen returns for a bar: its close and average, or None."""
    return None if bar is None or excluded or not bar[3] else bar[1:3]


class JudgedBars:
    """One ticker's bars with their verdicts; new closes re-judge only what they reach."""

    def __init__(self, bars: list | None, n: int, band: tuple[int, int], days: int):
        self.n, self.band, self.back = n, band, timedelta(days)
        self.bars = {bar[0]: tuple(bar) for bar in bars or ()}
        self.times = sorted(self.bars)
        self.breaches = Counter((t.year, t.month) for t in self.times if self.bars[t][4])
        self.looked_back = {(back.year, back.month) for back in (t - self.back for t in self.times)}

    def excluded(self) -> bool:
        return any(count and month in self.looked_back for month, count in self.breaches.items())

    def take(self, closes: dict) -> dict:
        """Add or revise the bars in ``closes``; returns those re-judged as they were, None where new."""
        judged, times, width = self.bars, self.times, max(self.n, 2)
        for time in closes.keys() - judged.keys():
            insort(times, time)
            back = time - self.back
            self.looked_back.add((back.year, back.month))
        reached = set()
        for time in closes:
            at = bisect_left(times, time)
            reached.update(range(at, min(at + width, len(times))))
        before = {times[i]: judged.get(times[i]) for i in reached}
        for i in sorted(reached):
            window = [closes[t] if t in closes else judged[t][1] for t in times[max(0, i - width + 1):i + 1]]
            time, prev = times[i], window[-2] if i else None
            old, new = before[time], _judge(time, window[-self.n:], prev, self.band, self.back)
            judged[time] = new
            if new[4] or old and old[4]:
                self.breaches[time.year, time.month] += new[4] - bool(old and old[4])
        return before


def judge_landings(excluded: bool | None, bars: list | None, landings: list | None,
                   n: int, band: tuple[int, int], days: int) -> tuple[bool, list, list]:
    """Take one ticker's ``landings``, ``(landed, time, close)`` in order, into its judged ``bars``.

    Returns whether the ticker is excluded now, its bars, and what each landing changed in the screen.
    """
    state = JudgedBars(bars, n, band, days)
    judged, excluded, changes = state.bars, bool(excluded), []
    for landed, rows in groupby(landings or (), key=itemgetter(0)):
        before = state.take({time: close for _, time, close in rows})
        was_excluded, excluded = excluded, state.excluded()
        for time in sorted(before) if excluded == was_excluded else state.times:
            old = _shown(before[time] if time in before else judged[time], was_excluded)
            new = _shown(judged[time], excluded)
            if old != new:
                change = "added" if old is None else "removed" if new is None else "changed"
                changes.append((landed, time, change, *(new or (None, None))))
    return excluded, [judged[t] for t in state.times], changes


def take_landings(state: DataFrame, feed: DataFrame, listing: DataFrame, n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """The screen's state once the feed rows ``feed``, all landed after those in ``state``, are taken in.

    Copies of a bar within a landing collapse before the shuffle; the greatest close wins, NULL lowest.
    """
    exact = ratio(band)
    judge = F.udf(lambda excluded, bars, landings: judge_landings(excluded, bars, landings, n, exact, days),
                  f"STRUCT<{_JUDGED}>")
    arriving = (listed(feed.select("ticker", "time", "close", "landed_at"), listing)
                .groupBy("ticker", "time", "landed_at").agg(F.max("close").alias("close"))
                .groupBy("ticker").agg(
                    F.max("landed_at").alias("_latest"),
                    F.array_sort(F.collect_list(F.struct(F.unix_micros("landed_at"), "time", "close"))).alias("_landings")))
    return (state.join(arriving, "ticker", "full_outer")
            .select("ticker", F.coalesce("_latest", "landed_at").alias("landed_at"),
                    judge("excluded", "bars", "_landings").alias("_judged"))
            .select("ticker", "landed_at", "_judged.*"))


def screen_rows(state: DataFrame) -> DataFrame:
    """The coded screen's result, read from its state."""
    return (state.where(~F.col("excluded")).select("ticker", F.inline("bars")).where("in_band")
            .select("ticker", "close", F.date_format("time", "yyyy-MM-dd").alias("date"), "ma5"))


def screen_changes(state: DataFrame) -> DataFrame:
    """One row per landing and screen row that it added, changed or removed."""
    return state.select("ticker", F.inline("changes")).select(
        F.timestamp_micros("landed_micros").alias("landed_at"), "ticker",
        F.date_format("time", "yyyy-MM-dd").alias("date"), "change", "close", "ma5")
