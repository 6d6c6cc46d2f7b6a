SELECT CAST(timezone('UTC', publish_time) AS DATE) AS day, reason, count(*) AS messages
FROM dec WHERE reason IS NOT NULL GROUP BY ALL
