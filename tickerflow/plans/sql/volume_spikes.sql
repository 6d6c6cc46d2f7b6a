, av AS (
  SELECT ticker, time, volume,
         avg(volume) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS avg_volume
  FROM hist
)
SELECT ticker, time, volume, avg_volume, CASE WHEN avg_volume <> 0 THEN volume / avg_volume END AS ratio
FROM av WHERE avg_volume IS NOT NULL AND volume > avg_volume * 3.0
