SELECT time, open, high, low, close, volume, ticker FROM hist
