SELECT time,
       count(CASE WHEN close > prev_close THEN 1 END) AS advancers,
       count(CASE WHEN close < prev_close THEN 1 END) AS decliners,
       count(CASE WHEN close = prev_close THEN 1 END) AS unchanged,
       count(CASE WHEN volume > 0 THEN 1 END) AS traded,
       sum(volume) AS total_volume
FROM flag GROUP BY time
