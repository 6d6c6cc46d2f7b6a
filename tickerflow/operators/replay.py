"""Replaying the screens over many run dates without re-running them per date.

Both replays rest on the fact that every per-bar feature (previous close,
moving average, breach flags) depends only on earlier bars, so a cut at a
run date never changes the features of the bars it keeps.

*Coded screen.*  Once a ticker is excluded it stays excluded, so the
exclusion becomes a date: the first run date at which both a qualifying
breach ``b`` and a bar looking back into ``b``'s month exist.  The screen's
rows for a run date ``R`` are then the ticker's in-band bars up to ``R``
when ``R`` is before that date.  Each in-band bar's running count is valid
from its own time to the next in-band bar, so expanding those intervals over
the numbered days of the history (linear in the result) yields every
(run date, ticker) row directly.

*Documented screen.*  For every as-of date the window is the last 90 days.
A ``RANGE`` window over day numbers evaluates it per ticker; probe rows are
added on as-of dates where the ticker has no bar so that its window is also
evaluated there.  Work is linear in history plus probes.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.prices import ratio
from tickerflow.operators.feed import by_ticker_in_time
from tickerflow.operators.indicators import bar_features
from tickerflow.operators.screens import stability_features
from tickerflow.operators.upkeep import JudgedBars

EPOCH = date(1970, 1, 1)


def exclusion_dates(features: DataFrame) -> DataFrame:
    """Per ticker, the first run date from which the coded screen excludes it."""
    looking_back = (features.groupBy("ticker", "lookback_month")
                    .agg(F.min("time").alias("_first_lookback")))
    qualifying = (features.where(F.col("breach") & F.col("lookback_dow").between(2, 6))
                  .select("ticker", F.col("month").alias("lookback_month")).distinct())
    return (qualifying.join(looking_back, ["ticker", "lookback_month"])
            .groupBy("ticker").agg(F.min("_first_lookback").alias("excluded_from")))


def replay_run_dates(history: DataFrame, start=None, end=None) -> DataFrame:
    """The run dates of a replay: bar times in ``[start, end]``, one column
    ``run_date``."""
    run_dates = history.select(F.col("time").alias("run_date")).distinct()
    if start is not None:
        run_dates = run_dates.where(F.col("run_date") >= F.lit(start).cast("date"))
    if end is not None:
        run_dates = run_dates.where(F.col("run_date") <= F.lit(end).cast("date"))
    return run_dates


def stability_screen_replay(history: DataFrame, start=None, end=None,
                            n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """``(run_date, ticker, bars)`` for every run date in ``[start, end]``."""
    feats = stability_features(history, n, band, days)
    # Every date that bounds a row's validity is a bar's, so days are handled by their number.
    numbered = history.select("time").distinct().select("time", F.row_number().over(Window.orderBy("time")).alias("_i"))
    w = by_ticker_in_time()
    in_band = feats.where("in_band").select("ticker", "time").join(numbered, "time")
    counted = in_band.select("ticker", "_i", F.row_number().over(w).cast("bigint").alias("bars"),
                             F.lead("_i").over(w).alias("_next"))
    excluded = (exclusion_dates(feats).join(numbered, F.col("excluded_from") == F.col("time"))
                .select("ticker", F.col("_i").alias("_excluded")))
    run_dates = replay_run_dates(history, start, end)
    wanted = numbered.join(run_dates, F.col("time") == F.col("run_date")).select("_i", "run_date")
    first, last = wanted.agg(F.min("_i"), F.max("_i")).first()
    until = F.least(F.col("_next") - 1, F.col("_excluded") - 1, F.lit(last or 0))  # nulls don't count
    intervals = (counted.join(excluded, "ticker", "left")
                 .select("ticker", "bars", F.greatest("_i", F.lit(first or 1)).alias("_from"), until.alias("_to"))
                 .where(F.col("_from") <= F.col("_to")))
    expanded = intervals.select("ticker", "bars", F.explode(F.sequence("_from", "_to")).alias("_i"))
    return expanded.join(wanted, "_i").select("run_date", "ticker", "bars")


def stable_growth_backtest(history: DataFrame, n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """``(as_of, ticker, growth, ma_range)`` for every as-of date in history."""
    feats = bar_features(history, n=n, days=days).select("ticker", "time", "close", "ma5")
    # Probes go from a bar to the ticker's next one, over numbered days: a far-off date adds one day, not millions.
    numbered = history.select("time").distinct().select("time", F.row_number().over(Window.orderBy("time")).alias("_i"))
    last = numbered.agg(F.coalesce(F.max("_i"), F.lit(0))).first()[0]
    after = feats.select("ticker", "time").join(numbered, "time").select(
        "ticker", F.col("time").alias("_bar_time"), F.col("_i").alias("_from"),
        F.lead("_i", 1, last + 1).over(Window.partitionBy("ticker").orderBy("_i")).alias("_next"))
    probes = (after.where("_next > _from + 1")
              .select("ticker", "_bar_time", F.explode(F.sequence(F.col("_from") + 1, F.col("_next") - 1)).alias("_i"))
              .join(numbered, "_i").where(F.col("time") <= F.date_add("_bar_time", days))
              .select("ticker", "time", F.lit(None).cast("bigint").alias("close"),
                      F.lit(None).cast("double").alias("ma5"), F.lit(False).alias("_bar")))
    rows = feats.withColumn("_bar", F.lit(True)).unionByName(probes)
    frame = (Window.partitionBy("ticker").orderBy(F.unix_date("time")).rangeBetween(-days, 0))
    bar_time = F.when(F.col("_bar"), F.col("time"))
    evaluated = rows.select(
        F.col("time").alias("as_of"), "ticker",
        F.min_by("close", bar_time).over(frame).alias("first_close"),
        F.max_by("close", bar_time).over(frame).alias("last_close"),
        F.min("ma5").over(frame).alias("_lo"),
        F.max("ma5").over(frame).alias("_hi"),
        F.max(F.col("_bar").cast("int")).over(frame).alias("_has_bar"))
    growth = F.try_divide((F.col("last_close") - F.col("first_close")).cast("double"),
                          F.col("first_close").cast("double"))
    ma_range = F.when(F.col("_lo") != 0, F.try_divide(F.col("_hi") - F.col("_lo"), F.col("_lo")))
    return (evaluated.where(F.col("_has_bar") == 1)
            .select("as_of", "ticker", growth.alias("growth"), ma_range.alias("ma_range"),
                    "first_close", "last_close")
            .where((F.col("last_close") > F.col("first_close")) & (F.col("first_close") != 0)
                   & (F.col("ma_range") <= F.lit(float(band))))
            .select("as_of", "ticker", "growth", "ma_range"))


def screen_turnover(history: DataFrame, start=None, end=None, **screen) -> DataFrame:
    """``(run_date, ticker, change)``: tickers that entered or left the coded
    screen's result since the previous run date in ``[start, end]``.

    The first run date has nothing to compare with and reports no change.
    Run dates are numbered; each ticker's replay rows are then one window over the ticker
    (at most one row per run date), where a gap in the numbering before a
    row is an entry and a gap after it an exit on the next run date.
    """
    run_dates = replay_run_dates(history, start, end)
    numbered = run_dates.select("run_date", F.row_number().over(Window.orderBy("run_date")).alias("_i"))
    pairs = stability_screen_replay(history, start, end, **screen).select("run_date", "ticker")
    replayed = pairs.join(numbered, "run_date")
    w = Window.partitionBy("ticker").orderBy("_i")
    marked = replayed.select("ticker", "_i", F.lag("_i").over(w).alias("_prev"), F.lead("_i").over(w).alias("_next"))
    entered = (marked.where((F.col("_i") > 1) & F.coalesce(F.col("_prev") != F.col("_i") - 1, F.lit(True)))
               .select("ticker", "_i", F.lit("entered").alias("change")))
    left = (marked.where(F.coalesce(F.col("_next") != F.col("_i") + 1, F.lit(True)))
            .select("ticker", (F.col("_i") + 1).alias("_i"), F.lit("left").alias("change")))
    return (entered.unionByName(left).join(numbered, "_i")
            .select("run_date", "ticker", "change"))


def screen_outcomes(history: DataFrame, days: int = 90, **screen) -> DataFrame:
    """How the documented screen's picks of each day did afterwards, next to the whole market.

    A bar's outcome is the return up to the ticker's first bar dated at least ``days`` days
    later; there is none without such a bar, or with a missing or zero close.  Returns for each
    day: ``market`` and ``picks`` (bars with an outcome), ``market_return`` and ``pick_return``
    (their means), and ``rising_picks``.
    """
    # Latest bars first, so that the frame only grows and its last row is the nearest later bar.
    later = Window.partitionBy("ticker").orderBy(-F.unix_date("time")).rangeBetween(Window.unboundedPreceding, -days)
    outcome = F.try_divide((F.col("_later") - F.col("close")).cast("double"), F.col("close").cast("double"))
    outcomes = history.select("ticker", "time", "close", F.last("close").over(later).alias("_later")).select(
        "ticker", F.col("time").alias("as_of"), outcome.alias("outcome"))
    picked = stable_growth_backtest(history, **screen).select("as_of", "ticker", F.lit(True).alias("picked"))
    pick = F.when(F.col("picked"), F.col("outcome"))
    return outcomes.join(picked, ["as_of", "ticker"], "left").groupBy("as_of").agg(
        F.count("outcome").alias("market"), F.avg("outcome").alias("market_return"), F.count(pick).alias("picks"),
        F.avg(pick).alias("pick_return"), F.count_if(pick > 0).alias("rising_picks"))


def known_bars(feed: DataFrame) -> DataFrame:
    """``ticker, time, close`` and the days ``_from`` up to before ``_to`` on whose evening it was the current close.

    A landing day counts as a whole, and the greatest close of the latest landing wins.
    """
    daily = (feed.groupBy("ticker", "time", F.to_date("landed_at").alias("_from"))
             .agg(F.max(F.struct("landed_at", "close")).alias("_best")))
    following = Window.partitionBy("ticker", "time").orderBy("_from")
    return daily.select("ticker", "time", F.col("_best.close").alias("close"), "_from", F.lead("_from").over(following).alias("_to"))


def differing_runs(versions: list, first_run: date, n: int, band: tuple[int, int], days: int) -> list[tuple[date, date, int, int]]:
    """Spans of days on which one ticker's run gave other rows than it would today, and how many rows then and now.

    ``versions`` are ``(since, day, close, last)``, days counted from 1970: a bar's close and the first run that saw it,
    and whether it is the close known today.  Both screens take their bars day by day, and only re-judged ones are compared.
    """
    arriving: dict[int, tuple[dict, dict]] = {}
    earliest = (first_run - EPOCH).days
    for since, day, close, last in sorted(versions, key=lambda v: v[:2]):
        time = EPOCH + timedelta(day)
        arriving.setdefault(since, ({}, {}))[0][time] = close
        if last:
            arriving.setdefault(max(day, earliest), ({}, {}))[1][time] = close
    sides = JudgedBars(None, n, band, days), JudgedBars(None, n, band, days)
    rows, excluded, other, spans, open_span = [0, 0], [False, False], set(), [], None
    for run in sorted(arriving):
        reached = set()
        for i, (side, closes) in enumerate(zip(sides, arriving[run])):
            closes = {t: c for t, c in closes.items() if t not in side.bars or side.bars[t][1] != c}
            if closes:
                before = side.take(closes)
                rows[i] += sum(side.bars[t][3] - bool(old and old[3]) for t, old in before.items())
                excluded[i] = side.excluded()
                reached |= before.keys()
        for time in reached:
            then, now = (bar[1:3] if bar and bar[3] else None for bar in (side.bars.get(time) for side in sides))
            (other.discard if then == now else other.add)(time)
        shown = tuple(0 if out else count for out, count in zip(excluded, rows))
        differs = shown[0] != shown[1] or bool(other and not any(excluded))
        if open_span:
            spans.append((open_span[0], EPOCH + timedelta(run), *open_span[1]))
        open_span = (EPOCH + timedelta(run), shown) if differs else None
    return spans


def outdated_screen_runs(bars: DataFrame, first_run, n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """Past daily runs of the coded screen that would give a ticker other rows today.

    ``bars`` comes from :func:`known_bars`; runs count from the day ``first_run``.  A run saw what
    had landed by the end of its day.  Each ticker's bars are taken in once, in the order in which
    runs came to see them, so the work grows with the landed bars and not with the runs.

    Returns ``run_date``, ``ticker``, and how many rows the screen gave then and gives now.
    """
    run_dates = bars.select(F.col("time").alias("run_date")).where(F.col("run_date") >= F.lit(first_run)).distinct()
    exact = ratio(band)
    differing = F.udf(lambda versions: differing_runs(versions, first_run, n, exact, days),
                      "ARRAY<STRUCT<low: DATE, high: DATE, bars_then: BIGINT, bars_now: BIGINT>>")
    since, last = F.greatest("time", "_from", F.lit(first_run)), F.col("_to").isNull()
    # Numbers cross to Python faster than rows and dates do.
    version = F.array(F.unix_date(since).cast("bigint"), F.unix_date("time").cast("bigint"), "close", last.cast("bigint"))
    spans = (bars.where(last | (since < F.col("_to"))).groupBy("ticker").agg(F.collect_list(version).alias("_versions"))
             .select("ticker", F.inline(differing("_versions"))))
    return (spans.select(F.explode(F.sequence("low", F.date_sub("high", 1))).alias("run_date"), "ticker", "bars_then", "bars_now")
            .join(run_dates, "run_date", "left_semi"))
