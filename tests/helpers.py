"""Small builders for hand-made test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BAR_SCHEMA = "time DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, ticker STRING"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def bars(spark: SparkSession, spec: dict[str, list[tuple[str, int | None]]], year: int = 2023) -> DataFrame:
    """History bars from ``{ticker: [("MM-DD", close), ...]}``; other prices copy the close."""
    rows = []
    for ticker, points in spec.items():
        for day, close in points:
            when = d(f"{year}-{day}") if len(day) == 5 else d(day)
            rows.append((when, close, close, close, close, 1000, ticker))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def rows_of(df: DataFrame, *cols: str) -> set[tuple]:
    return {tuple(r[c] for c in cols) for r in df.collect()}
