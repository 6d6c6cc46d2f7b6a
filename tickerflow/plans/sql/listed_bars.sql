SELECT time, open, high, low, close, volume, ticker, source_file, landed_at FROM daily_bars
WHERE ticker IN (SELECT ticker FROM listings)
