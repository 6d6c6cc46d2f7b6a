SELECT message_id, CASE WHEN reason IS NULL THEN tk END AS ticker, CASE WHEN reason IS NULL THEN px END AS price,
       CASE WHEN reason IS NULL THEN tm END AS time, reason
FROM dec
