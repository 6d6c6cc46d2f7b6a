SELECT ticker, time, close, prev_close, ma5, date, three_months_ago, lookback_dow, month, lookback_month,
       CASE WHEN prev_close <> 0 THEN abs((ma5 - prev_close) / prev_close) END AS deviation
FROM flag
