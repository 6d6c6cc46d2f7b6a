"""Approximate statistics stay within their stated error of the exact answer.

The exact answers are computed by brute force over the same rows: counts of
distinct tickers, and the rank of each returned quantile among its group's
values.
"""

import pytest
from pyspark.sql import functions as F

from tickerflow.operators import indicators, market, quotes as q
from tickerflow.plans.screening import load_history
from tickerflow.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _groups(rows, key, value):
    out = {}
    for r in rows:
        if r[value] is not None:
            out.setdefault(r[key], []).append(r[value])
    return out


def _rank_ok(values, x, p, accuracy):
    """``x`` is a group value whose rank is within ``n / accuracy`` of ``p * n``."""
    n = len(values)
    below = sum(v < x for v in values)
    at_or_below = sum(v <= x for v in values)
    tol = n / accuracy + 1
    return x in values and below <= p * n + tol and at_or_below >= p * n - tol


def test_distinct_tickers_close_to_exact(spark, root):
    good = q.good_quotes(tables.quote_messages(spark, root))
    got = {r.day: r.tickers for r in q.approx_distinct_tickers(good).collect()}
    exact = {r.day: r.n for r in
             good.groupBy(F.to_date("time").alias("day")).agg(F.count_distinct("ticker").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n), day


def test_drop_quantiles_have_the_right_rank(spark, root):
    priced = q.with_expected(q.good_quotes(tables.quote_messages(spark, root)), tables.watchlist(spark, root))
    rows = priced.select("ticker", "pct_drop").collect()
    values = _groups(rows, "ticker", "pct_drop")
    counts = {}
    for r in rows:
        counts[r.ticker] = counts.get(r.ticker, 0) + 1
    got = q.approx_drop_quantiles(priced).collect()
    assert {r.ticker for r in got} == set(counts)
    for r in got:
        assert r.quotes == counts[r.ticker]
        if r.ticker not in values:
            assert r.p50 is None and r.p90 is None
            continue
        assert _rank_ok(values[r.ticker], r.p50, 0.5, 10_000), r.ticker
        assert _rank_ok(values[r.ticker], r.p90, 0.9, 10_000), r.ticker


def test_return_quartiles_have_the_right_rank(spark, root):
    history = load_history(spark, root, columns=["time", "ticker", "close"])
    rets = indicators.daily_returns(history).where(F.col("ret").isNotNull())
    values = _groups(rets.select("time", "ret").collect(), "time", "ret")
    got = market.return_quantiles(history).collect()
    assert {r.time for r in got} == set(values)
    for r in got:
        assert r.tickers == len(values[r.time])
        for p, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values[r.time], x, p, market.QUANTILE_ACCURACY), (r.time, p)
