SELECT time, open, high, low, close, volume, ticker, source_file, landed_at FROM cur
