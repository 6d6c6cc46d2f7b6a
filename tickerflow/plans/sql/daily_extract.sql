SELECT time, open, high, low, close, volume, ticker FROM hist
WHERE time = (SELECT max(time) FROM daily_bars)
