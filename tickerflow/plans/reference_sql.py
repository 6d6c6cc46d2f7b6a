"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file states one job's result over the raw tables
registered as views under their own names, with the job's default
parameters.  Files whose names start with ``_`` are shared ``WITH`` prefixes.
The test suite runs these statements in DuckDB and compares them with the
Spark jobs row for row.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

#: Shared prefixes of each statement; the default is the bar-history prefix.
_QUOTES = ["_quotes"]
_BOARD = ["_board"]
_PREFIXES = {
    "stable_growth_screen": ["_history", "_growth"],
    "most_stable_top_k": ["_history", "_growth"],
    "screen_disagreement": ["_history", "_growth"],
    "ticker_coverage": ["_history", "_market_days"],
    "missing_bar_days": ["_history", "_market_days"],
    "decode_quote_messages": _QUOTES,
    "watched_quotes": _QUOTES,
    "quote_reject_summary": _QUOTES,
    "repeated_polls": _QUOTES,
    "latest_quote_per_ticker": _QUOTES,
    "hourly_quote_bars": _QUOTES,
    "hourly_snapshots": _QUOTES,
    "alert_daily_summary": _QUOTES,
    "alert_stream": _QUOTES,
    "drop_episodes": _QUOTES,
    "ingest_quote_messages": _QUOTES,
    "late_quote_report": _QUOTES,
    "watchlist_audit": _QUOTES,
    "heavy_hitter_tickers": _QUOTES,
    "normalize_board": _BOARD,
    "quotes_with_expected": _BOARD,
    "drop_alerts": _BOARD,
    "quote_monitor": _BOARD,
    "board_band_check": _BOARD,
    "missed_polls": _BOARD,
    "publish_board_quotes": _BOARD,
    "cooled_drop_alerts": _BOARD,
    "board_vwap": _BOARD,
}


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    parts = [_read(p) for p in _PREFIXES.get(name, ["_history"])] + [_read(name)]
    return "\n".join(parts)
