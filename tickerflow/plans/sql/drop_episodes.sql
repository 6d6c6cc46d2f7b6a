, marked AS (
  SELECT *, pct_drop >= 10 AS low,
         lead(time) OVER w AS next_time,
         row_number() OVER w - row_number() OVER (PARTITION BY ticker, pct_drop >= 10 ORDER BY time, message_id) AS run
  FROM watched WINDOW w AS (PARTITION BY ticker ORDER BY time, message_id)
)
SELECT arg_min(message_id, (time, message_id)) AS first_message_id, ticker, min(time) AS start_time, max(time) AS end_time,
       count(*) AS quotes, max(pct_drop) AS max_drop, arg_max_null(next_time, (time, message_id)) AS recovered_at
FROM marked WHERE low GROUP BY ticker, run
