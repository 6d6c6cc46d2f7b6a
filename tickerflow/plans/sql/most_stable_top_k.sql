SELECT CAST(row_number() OVER (ORDER BY ma_range, ticker) AS INTEGER) AS rank, ticker, ma_range, growth
FROM growth ORDER BY ma_range, ticker LIMIT 10
