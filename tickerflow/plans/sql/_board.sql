-- Shared prefix: board rows as local-time quotes, with expected prices.  DuckDB dialect.
WITH bq AS (
  SELECT poll_id, ticker, price,
         date_trunc('second', timezone('UTC', polled_at) + INTERVAL 7 HOUR) AS time,
         polled_at, floor_price, ceiling_price
  FROM board_polls
),
bw AS (
  SELECT bq.poll_id, bq.ticker, bq.price, bq.time, w.expected_price,
         CASE WHEN w.expected_price <> 0 THEN CAST(w.expected_price - bq.price AS DOUBLE) / w.expected_price * 100 END AS pct_drop
  FROM bq JOIN watchlist w ON bq.ticker = w.ticker
)
