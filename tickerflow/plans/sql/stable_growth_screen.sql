SELECT ticker, first_close, last_close, growth, ma_range FROM growth
