SELECT ticker, date_trunc('hour', time) AS hour_start,
       arg_min(time, (time, price)) AS time, arg_min(price, (time, price)) AS price
FROM good WHERE isodow(time) <= 5 AND hour(time) BETWEEN 10 AND 15
GROUP BY ticker, date_trunc('hour', time)
