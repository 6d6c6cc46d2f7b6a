-- Shared prefix: current bars (latest landing, greatest close, NULL lowest)
-- and the history of listed tickers.  DuckDB dialect.
WITH cur AS (
  SELECT time, open, high, low, close, volume, ticker, source_file, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, time
                                 ORDER BY landed_at DESC, close DESC NULLS LAST,
                                          volume DESC NULLS LAST, open DESC NULLS LAST,
                                          high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM daily_bars) WHERE rn = 1
),
hist AS (
  SELECT time, open, high, low, close, volume, ticker FROM cur
  WHERE ticker IN (SELECT ticker FROM listings)
),
feat AS (
  SELECT ticker, time, close, volume,
         lag(close) OVER (PARTITION BY ticker ORDER BY time) AS prev_close,
         avg(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5,
         sum(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
         count(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c5,
         row_number() OVER (PARTITION BY ticker ORDER BY time) AS seq,
         strftime(time, '%Y-%m-%d') AS date,
         CAST(time - INTERVAL 90 DAY AS DATE) AS three_months_ago,
         CAST(isodow(CAST(time - INTERVAL 90 DAY AS DATE)) % 7 + 1 AS INTEGER) AS lookback_dow,
         CAST(date_trunc('month', time) AS DATE) AS month,
         CAST(date_trunc('month', CAST(time - INTERVAL 90 DAY AS DATE)) AS DATE) AS lookback_month
  FROM hist
),
flag AS (
  SELECT *,
         c5 > 0 AND prev_close IS NOT NULL AND 20 * s5 >= 21 * c5 * prev_close AS up,
         c5 > 0 AND prev_close IS NOT NULL AND 20 * s5 <= 19 * c5 * prev_close AS down,
         c5 > 0 AND prev_close IS NOT NULL AND prev_close <> 0
           AND abs(s5 - c5 * prev_close) * 20 <= c5 * abs(prev_close) AS inband
  FROM feat
),
lb AS (SELECT DISTINCT ticker, lookback_month FROM flag),
lbb AS (
  SELECT f.* FROM flag f
  WHERE (f.up OR f.down) AND f.lookback_dow BETWEEN 2 AND 6
    AND EXISTS (SELECT 1 FROM lb WHERE lb.ticker = f.ticker AND lb.lookback_month = f.month)
),
ex AS (SELECT DISTINCT ticker FROM lbb)
