SELECT ticker, CAST(time AS DATE) AS day, count(*) AS alerts, max(pct_drop) AS max_drop, min(time) AS first_alert
FROM watched WHERE pct_drop >= 10 GROUP BY ticker, CAST(time AS DATE)
