, cut AS (SELECT max(time) AS d FROM hist),
win AS (
  SELECT f.* FROM flag f, cut WHERE f.time <= cut.d AND f.time >= CAST(cut.d - INTERVAL 90 DAY AS DATE)
),
agg AS (
  SELECT ticker, arg_min_null(close, time) AS first_close, arg_max_null(close, time) AS last_close,
         min(ma5) AS lo, max(ma5) AS hi
  FROM win GROUP BY ticker
),
growth AS (
  SELECT ticker, first_close, last_close,
         CAST(last_close - first_close AS DOUBLE) / first_close AS growth,
         (hi - lo) / lo AS ma_range
  FROM agg
  WHERE last_close > first_close AND first_close <> 0 AND lo <> 0 AND (hi - lo) / lo <= 0.05
)
