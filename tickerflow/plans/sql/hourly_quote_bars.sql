SELECT ticker, date_trunc('hour', time) AS hour_start,
       arg_min(price, (time, message_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, message_id)) AS close, count(*) AS quotes
FROM good GROUP BY ticker, date_trunc('hour', time)
