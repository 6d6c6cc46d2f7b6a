, rets AS (
  SELECT ticker, time, seq,
         CASE WHEN prev_close <> 0 THEN CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS ret
  FROM flag
),
vol AS (
  SELECT ticker, time, seq, ret,
         count(ret) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n,
         stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
  FROM rets WHERE seq > 1
)
SELECT ticker, time, ret, CASE WHEN n = 20 THEN sd END AS volatility FROM vol
