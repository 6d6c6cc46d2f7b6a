
SELECT f.time, coalesce(s.sector, 'unclassified') AS sector,
       count(CASE WHEN close > prev_close THEN 1 END) AS advancers,
       count(CASE WHEN close < prev_close THEN 1 END) AS decliners,
       count(CASE WHEN close = prev_close THEN 1 END) AS unchanged
FROM flag f LEFT JOIN ticker_sectors s ON s.ticker = f.ticker GROUP BY ALL
