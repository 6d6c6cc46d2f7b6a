"""The two stock screens and the operators they are built from.

*Coded* screen (:func:`stability_screen`): keep in-band bars of every ticker
that has no qualifying look-back breach.  A ticker is excluded when a bar
``b`` breaches the 5% band, ``b.time - 90 days`` falls Monday to Friday, and
some bar ``o`` of the same ticker looks back (``o.time - 90 days``) into
``b``'s calendar month.  There is no growth test and no recency filter;
a Friday breach never excludes (90 days earlier is a Saturday).

*Documented* screen (:func:`stable_growth`): as of a date, tickers whose close
rose over the last 90 days while the 5-bar average stayed within a 5% range.

Plan shape: features come from the per-ticker windows of
:mod:`tickerflow.operators.feed`; the exclusion test is two more windows over
the same ticker partition (the set of look-back months and an "any" flag),
so the coded screen runs on a single exchange by ``ticker``.  The set holds
at most one month per calendar month of the ticker's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.prices import breach_down, breach_up, in_band
from tickerflow.operators.indicators import bar_features

SCREEN_COLUMNS = ["ticker", "close", "date", "ma5"]


def with_breach(features: DataFrame, band=0.05) -> DataFrame:
    """``breach_up``, ``breach_down`` and ``breach`` flags, decided exactly.

    NULL averages or previous closes never breach; a zero previous close
    with a non-negative average breaches upward.
    """
    up = F.coalesce(breach_up(F.col("ma5_sum"), F.col("ma5_count"), F.col("prev_close"), band), F.lit(False))
    down = F.coalesce(breach_down(F.col("ma5_sum"), F.col("ma5_count"), F.col("prev_close"), band), F.lit(False))
    return (features.withColumn("breach_up", up)
            .withColumn("breach_down", down)
            .withColumn("breach", up | down))


def with_lookback_breach(features: DataFrame, band=0.05) -> DataFrame:
    """Flag breaching bars that count against their ticker.

    ``lookback_breach`` holds for a breaching bar whose look-back date is a
    weekday and whose month is the look-back month of some bar of the same
    ticker; ``excluded`` holds on every bar of a ticker with such a bar.
    """
    ticker = Window.partitionBy("ticker")
    flagged = (with_breach(features, band)
               .withColumn("_lookback_months", F.collect_set("lookback_month").over(ticker))
               .withColumn("lookback_breach",
                           F.col("breach") & F.col("lookback_dow").between(2, 6)
                           & F.array_contains("_lookback_months", F.col("month")))
               .drop("_lookback_months"))
    return flagged.withColumn("excluded", F.max("lookback_breach").over(ticker))


def stability_features(history: DataFrame, n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """Bar features with breach, in-band and exclusion flags."""
    feats = with_lookback_breach(bar_features(history, n=n, days=days), band)
    return feats.withColumn("in_band", in_band(F.col("ma5_sum"), F.col("ma5_count"), F.col("prev_close"), band))


def stability_screen(history: DataFrame, n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """The coded screen: in-band bars of tickers without a look-back breach.

    Exactly ``band`` both breaches and is in band.  A ticker's first bar is
    never returned (no previous close); a NULL close can be.
    """
    return (stability_features(history, n, band, days)
            .where(~F.col("excluded") & F.col("in_band"))
            .select(*SCREEN_COLUMNS))


def band_breaches(history: DataFrame, n: int = 5, band=0.05) -> DataFrame:
    """Every breaching bar with its direction, no weekday or month condition."""
    return (with_breach(bar_features(history, n=n), band)
            .where("breach")
            .select("ticker", "time", "prev_close", "ma5",
                    F.when(F.col("breach_up"), "up").otherwise("down").alias("direction")))


def lookback_breaches(history: DataFrame, n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """The breaching bars that exclude their ticker, with the month they match in."""
    return (stability_features(history, n, band, days)
            .where("lookback_breach")
            .select("ticker", "time", "month", "prev_close", "ma5"))


def excluded_tickers(history: DataFrame, n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """Tickers the coded screen removes.  A partial aggregate per ticker."""
    return lookback_breaches(history, n, band, days).select("ticker").distinct()


def stable_growth(history: DataFrame, as_of=None, n: int = 5, band=0.05, days: int = 90) -> DataFrame:
    """The documented screen as of ``as_of`` (default: the latest bar time).

    ``ma5`` uses all history up to ``as_of``; the window is
    ``[as_of - days, as_of]``.  Keep tickers with ``last_close > first_close``
    and ``(max ma5 - min ma5) / min ma5 <= band``; any NULL or zero divisor
    fails.
    """
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else F.lit(latest_time(history)).cast("date")
    feats = bar_features(history.where(F.col("time") <= as_of_col), n=n, days=days)
    window_bars = feats.where(F.col("time") >= F.date_sub(as_of_col, days))
    return summarize_growth(window_bars.groupBy("ticker"), band)


def summarize_growth(grouped, band=0.05) -> DataFrame:
    """Aggregate window bars into first/last close and MA range, then keep survivors."""
    agg = grouped.agg(
        F.min_by("close", "time").alias("first_close"),
        F.max_by("close", "time").alias("last_close"),
        F.min("ma5").alias("_lo"),
        F.max("ma5").alias("_hi"),
    )
    growth = F.try_divide((F.col("last_close") - F.col("first_close")).cast("double"),
                          F.col("first_close").cast("double"))
    ma_range = F.try_divide(F.col("_hi") - F.col("_lo"), F.col("_lo"))
    keys = [c for c in agg.columns if c not in ("first_close", "last_close", "_lo", "_hi")]
    return (agg.withColumn("growth", growth)
            .withColumn("ma_range", F.when(F.col("_lo") != 0, ma_range))
            .where((F.col("last_close") > F.col("first_close")) & (F.col("first_close") != 0)
                   & (F.col("ma_range") <= F.lit(float(band))))
            .select(*keys, "first_close", "last_close", "growth", "ma_range"))


def latest_time(history: DataFrame):
    """The greatest bar time (one small aggregate job)."""
    return history.agg(F.max("time")).first()[0]


def most_stable(history: DataFrame, as_of=None, k: int = 10, **screen) -> DataFrame:
    """The ``k`` surviving tickers with the narrowest MA range, ranked 1..k.

    ``orderBy().limit()`` plans as a take-ordered: each partition keeps its
    own top ``k`` and only those reach the final merge.
    """
    top = (stable_growth(history, as_of, **screen)
           .orderBy(F.col("ma_range").asc(), F.col("ticker").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("ma_range").asc(), F.col("ticker").asc()))
    return top.select(rank.cast("int").alias("rank"), "ticker", "ma_range", "growth")


def screen_disagreement(history: DataFrame, as_of=None) -> DataFrame:
    """Tickers where the coded and documented screens disagree as of ``as_of``."""
    as_of = as_of if as_of is not None else latest_time(history)
    upto = history.where(F.col("time") <= F.lit(as_of).cast("date"))
    coded = stability_screen(upto).select("ticker").distinct().withColumn("coded", F.lit(True))
    documented = stable_growth(upto, as_of).select("ticker").withColumn("documented", F.lit(True))
    both = coded.join(documented, "ticker", "full_outer")
    return (both.select("ticker",
                        F.coalesce("coded", F.lit(False)).alias("coded"),
                        F.coalesce("documented", F.lit(False)).alias("documented"))
            .where(F.col("coded") != F.col("documented")))
