SELECT message_id, ticker, time, publish_time,
       CAST(floor(epoch_us(publish_time) / 1e6 - (epoch(time) - 7 * 3600)) AS BIGINT) AS lag_seconds
FROM good
WHERE floor(epoch_us(publish_time) / 1e6 - (epoch(time) - 7 * 3600)) > 600
