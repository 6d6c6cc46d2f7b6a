, latest AS (SELECT time, max(landed_at) AS landed_at FROM daily_bars GROUP BY time)
SELECT b.time, b.open, b.high, b.low, b.close, b.volume, b.ticker
FROM daily_bars b JOIN latest l ON b.time = l.time AND b.landed_at = l.landed_at
WHERE b.ticker IN (SELECT ticker FROM listings)
