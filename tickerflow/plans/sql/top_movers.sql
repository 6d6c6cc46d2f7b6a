, rets AS (
  SELECT ticker, time, prev_close, close,
         CASE WHEN prev_close <> 0 THEN CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS ret
  FROM flag WHERE seq > 1
),
sided AS (
  SELECT *, CASE WHEN ret > 0 THEN 'gainer' ELSE 'loser' END AS side
  FROM rets WHERE ret IS NOT NULL AND ret <> 0
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY time, side ORDER BY abs(ret) DESC, ticker ASC) AS INTEGER) AS rank
  FROM sided
)
SELECT time, side, rank, ticker, prev_close, close, ret FROM ranked WHERE rank <= 5
