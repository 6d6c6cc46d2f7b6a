SELECT ticker, time, close, ma5 AS ma, CAST(c5 AS INTEGER) AS closes_used FROM flag
