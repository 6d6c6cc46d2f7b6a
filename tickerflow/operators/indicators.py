"""Per-ticker indicators over bar history: previous close, moving averages,
returns and the calendar columns the screens use.

All functions take bar history (one row per ticker and time) and add
columns with window functions over :func:`by_ticker_in_time`.  Frames are
``ROWS`` frames: "the bar and the four before it" means the previous rows
of the same ticker however many calendar days back they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.prices import deviation
from tickerflow.operators.feed import by_ticker_in_time


def with_prev_close(bars: DataFrame, offset: int = 1) -> DataFrame:
    """``prev_close``: the close ``offset`` bars earlier; NULL on the first bars."""
    return bars.withColumn("prev_close", F.lag("close", offset).over(by_ticker_in_time()))


def with_moving_average(bars: DataFrame, n: int = 5, name: str = "ma5") -> DataFrame:
    """Trailing mean of non-NULL closes over this bar and the ``n - 1`` before it.

    Also adds ``<name>_sum`` and ``<name>_count`` (sum and number of non-NULL
    closes in the frame) so that band tests can be decided exactly.
    """
    if n < 1:
        raise ValueError("n must be a positive number of bars")
    frame = by_ticker_in_time().rowsBetween(-(n - 1), 0)
    return (bars
            .withColumn(name, F.avg("close").over(frame))
            .withColumn(f"{name}_sum", F.sum("close").over(frame))
            .withColumn(f"{name}_count", F.count("close").over(frame)))


def with_calendar(bars: DataFrame, days: int = 90) -> DataFrame:
    """Day key and look-back columns.

    ``date`` is ``time`` as ``yyyy-MM-dd``; ``three_months_ago`` is ``days``
    days earlier (not three calendar months); ``lookback_dow`` its weekday,
    Sunday 1 to Saturday 7; ``month`` and ``lookback_month`` the first days of
    the months of ``time`` and of the look-back date.
    """
    back = F.date_sub("time", days)
    return (bars
            .withColumn("date", F.date_format("time", "yyyy-MM-dd"))
            .withColumn("three_months_ago", back)
            .withColumn("lookback_dow", F.dayofweek(back))
            .withColumn("month", F.trunc("time", "month"))
            .withColumn("lookback_month", F.trunc(back, "month")))


def bar_features(history: DataFrame, n: int = 5, days: int = 90) -> DataFrame:
    """Everything the screens derive per bar, in one pass over the ticker windows."""
    feats = with_calendar(with_moving_average(with_prev_close(history), n=n), days=days)
    return feats.withColumn("deviation", deviation(F.col("ma5"), F.col("prev_close")))


def daily_returns(history: DataFrame) -> DataFrame:
    """Close-to-close return of every bar but each ticker's first.

    ``ret = close / prev_close - 1``; NULL if either close is NULL or the
    previous one is zero.
    """
    return (with_prev_close(history)
            .withColumn("_n", F.row_number().over(by_ticker_in_time()))
            .where(F.col("_n") > 1)
            .select("ticker", "time", "prev_close", "close",
                    (F.try_divide(F.col("close").cast("double"), F.col("prev_close").cast("double"))
                     - F.lit(1.0)).alias("ret")))


def moving_average(history: DataFrame, n: int = 5) -> DataFrame:
    """``ma`` over the last ``n`` bars and how many non-NULL closes entered it."""
    return (with_moving_average(history, n=n, name="ma")
            .select("ticker", "time", "close", "ma", F.col("ma_count").cast("int").alias("closes_used")))


def max_drawdown(history: DataFrame) -> DataFrame:
    """Deepest peak-to-trough fall of each ticker's closes.

    ``drawdown = trough_close / peak_close - 1`` where the peak is the highest
    close up to the trough (the earliest bar reaching it).  The running peak
    is a ``max(struct(close, -day))`` over the ticker's time-ordered window, so
    it shares the history's exchange; the deepest fall per ticker is an
    aggregate.  Bars with NULL closes are skipped; tickers whose peak is not
    positive give no row.
    """
    w = by_ticker_in_time().rowsBetween(Window.unboundedPreceding, 0)
    priced = history.where(F.col("close").isNotNull())
    peak = F.max(F.struct(F.col("close"), (-F.unix_date("time")).alias("neg_day"))).over(w)
    with_peak = (priced.withColumn("_peak", peak)
                 .withColumn("peak_close", F.col("_peak.close"))
                 .withColumn("peak_time", F.date_from_unix_date(-F.col("_peak.neg_day")))
                 .where(F.col("peak_close") > 0)
                 .withColumn("drawdown", F.col("close") / F.col("peak_close") - F.lit(1.0)))
    deepest = F.min(F.struct("drawdown", "time", "close", "peak_time", "peak_close")).alias("_d")
    return (with_peak.groupBy("ticker").agg(deepest)
            .select("ticker", F.col("_d.peak_time").alias("peak_time"), F.col("_d.peak_close").alias("peak_close"),
                    F.col("_d.time").alias("trough_time"), F.col("_d.close").alias("trough_close"),
                    F.col("_d.drawdown").alias("drawdown")))


def volume_spikes(history: DataFrame, n: int = 20, factor: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the mean volume of the ``n`` bars before.

    The mean skips NULL volumes; bars without earlier volumes are never spikes.
    ``ratio`` is NULL where the trailing mean is zero (any traded volume then
    counts as a spike).
    """
    prior = by_ticker_in_time().rowsBetween(-n, -1)
    return (history.withColumn("avg_volume", F.avg("volume").over(prior))
            .where(F.col("avg_volume").isNotNull() & (F.col("volume") > F.col("avg_volume") * F.lit(float(factor))))
            .select("ticker", "time", "volume", "avg_volume",
                    F.try_divide(F.col("volume"), F.col("avg_volume")).alias("ratio")))


def return_volatility(history: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of each ticker's last ``n`` daily returns.

    One row per bar but each ticker's first, as :func:`daily_returns` gives
    them; ``volatility`` is NULL until ``n`` non-NULL returns fill the frame.
    The frame is a further window over the same ticker partitioning and time
    order, so it adds no exchange.
    """
    if n < 2:
        raise ValueError("n must be at least two returns")
    frame = by_ticker_in_time().rowsBetween(-(n - 1), 0)
    rets = daily_returns(history)
    return (rets.withColumn("_n", F.count("ret").over(frame))
            .withColumn("_sd", F.stddev_samp("ret").over(frame))
            .select("ticker", "time", "ret", F.when(F.col("_n") == n, F.col("_sd")).alias("volatility")))
