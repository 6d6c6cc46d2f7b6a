"""tickerflow: stock-market data pipelines on Spark.

Daily OHLCV bars, hourly price-board polls and a quote topic are turned into
screens, alerts and warehouse tables with DataFrames, Spark SQL and
Structured Streaming.  Every transformation is a plain ``DataFrame ->
DataFrame`` function that composes with ``DataFrame.transform`` and works
for batch and streaming frames alike; I/O stays at the edges
(``tickerflow.sources``) and whole jobs live in ``tickerflow.plans`` and
``tickerflow.streaming``.
"""

__version__ = "0.1.0"
