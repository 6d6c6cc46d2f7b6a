, pk AS (
  SELECT ticker, time, close,
         max(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
  FROM hist WHERE close IS NOT NULL
),
pt AS (
  SELECT p.*, (SELECT min(q.time) FROM pk q WHERE q.ticker = p.ticker AND q.time <= p.time AND q.close = p.peak_close) AS peak_time,
         CAST(p.close AS DOUBLE) / p.peak_close - 1 AS drawdown
  FROM pk p WHERE p.peak_close > 0
)
SELECT ticker, arg_min(peak_time, (drawdown, time)) AS peak_time, arg_min(peak_close, (drawdown, time)) AS peak_close,
       arg_min(time, (drawdown, time)) AS trough_time, arg_min(close, (drawdown, time)) AS trough_close,
       min(drawdown) AS drawdown
FROM pt GROUP BY ticker
