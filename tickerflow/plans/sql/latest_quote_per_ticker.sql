SELECT ticker, arg_max(time, (time, message_id)) AS time, arg_max(price, (time, message_id)) AS price,
       arg_max(message_id, (time, message_id)) AS message_id
FROM good GROUP BY ticker
