, polls AS (
  SELECT b.ticker, b.poll_id, min(b.polled_at) AS polled_at, max(b.price) AS price, max(b.total_volume) AS total_volume
  FROM board_polls b
  WHERE b.price IS NOT NULL AND b.total_volume IS NOT NULL AND b.ticker IN (SELECT ticker FROM watchlist)
  GROUP BY b.ticker, b.poll_id
),
dayed AS (
  SELECT *, CAST(timezone('UTC', polled_at) + INTERVAL 7 HOUR AS DATE) AS day FROM polls
),
traded AS (
  SELECT *, greatest(total_volume - coalesce(max(total_volume) OVER (PARTITION BY ticker, day ORDER BY polled_at, poll_id
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS added
  FROM dayed
)
SELECT ticker, day, count(*) AS polls, sum(added) AS traded_volume,
       CASE WHEN sum(added) > 0 THEN CAST(sum(price * added) AS DOUBLE) / sum(added) END AS vwap
FROM traded GROUP BY ticker, day
