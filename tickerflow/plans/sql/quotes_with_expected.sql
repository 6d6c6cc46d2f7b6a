SELECT poll_id, ticker, price, time, expected_price, pct_drop FROM bw
