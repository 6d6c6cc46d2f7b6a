, bp AS (
  SELECT ticker, polled_at, poll_id, price,
         CAST(timezone('UTC', polled_at) + INTERVAL 7 HOUR AS DATE) AS day,
         date_trunc('second', timezone('UTC', polled_at) + INTERVAL 7 HOUR) AS board_time
  FROM board_polls
  WHERE price IS NOT NULL AND ticker IN (SELECT ticker FROM watchlist)
),
lastb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY polled_at DESC, poll_id DESC) AS rn
    FROM bp) WHERE rn = 1
)
SELECT l.ticker, l.day, l.board_time, l.price AS board_price, h.close,
       CASE WHEN h.close <> 0 THEN CAST(l.price - h.close AS DOUBLE) / h.close * 100 END AS gap_pct
FROM lastb l LEFT JOIN hist h ON h.ticker = l.ticker AND h.time = l.day
