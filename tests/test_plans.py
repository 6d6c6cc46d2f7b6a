"""Physical plans stay in the JVM and never pair rows wholesale.

Each batch job's planned physical plan is checked for Python evaluation
nodes and for cartesian or nested-loop joins.  The watchlist lookup must
plan as a broadcast hash join when the watchlist is small.
"""

import pytest

from tickerflow.plans import feed_jobs, quote_jobs, screening

JOBS = {
    screening: ["stability_screen", "bar_features", "band_breaches", "excluded_tickers", "lookback_breaches",
                "moving_average", "daily_returns", "stable_growth_screen", "most_stable_top_k",
                "screen_disagreement", "max_drawdown", "volume_spikes"],
    feed_jobs: ["listed_bars", "daily_extract", "ingest_errors", "bar_revisions", "ticker_coverage",
                "missing_bar_days", "late_day_files", "market_breadth", "ticker_performance",
                "approx_return_quantiles", "stability_screen_replay", "stable_growth_backtest", "top_movers",
                "return_volatility", "screen_turnover"],
    quote_jobs: ["decode_quote_messages", "watched_quotes", "quote_reject_summary", "repeated_polls",
                 "hourly_quote_bars", "alert_daily_summary", "approx_distinct_quoted_tickers",
                 "approx_drop_quantiles", "heavy_hitter_tickers", "late_quote_report", "watchlist_audit",
                 "normalize_board", "quotes_with_expected", "drop_alerts", "board_band_check", "missed_polls",
                 "cooled_drop_alerts", "watchlist_price_gap", "board_vwap"],
}
CASES = [(module, name) for module, names in JOBS.items() for name in names]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES, ids=[name for _, name in CASES])
def test_plan_has_no_python_and_no_product(spark, data_dir, module, name):
    plan = plan_of(getattr(module, name)(spark, f"{data_dir}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_watchlist_lookup_broadcasts(spark, data_dir):
    assert "BroadcastHashJoin" in plan_of(quote_jobs.quotes_with_expected(spark, f"{data_dir}/sf0.001"))
