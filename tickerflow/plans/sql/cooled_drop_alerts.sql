, al AS (
  SELECT poll_id, ticker, price, time, expected_price, pct_drop,
         ticker || ' is now dropping ' || printf('%.2f', pct_drop) || '%!' AS message,
         date_trunc('hour', time) AS hour_start
  FROM bw WHERE pct_drop >= 10
)
SELECT ticker, hour_start, arg_min(poll_id, (time, poll_id)) AS poll_id, min(time) AS time,
       arg_min(price, (time, poll_id)) AS price, arg_min(expected_price, (time, poll_id)) AS expected_price,
       arg_min(pct_drop, (time, poll_id)) AS pct_drop, arg_min(message, (time, poll_id)) AS message,
       count(*) AS alerts
FROM al GROUP BY ticker, hour_start
