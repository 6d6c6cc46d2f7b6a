SELECT ticker, time, month, prev_close, ma5 FROM lbb
