SELECT poll_id, ticker, price, time, expected_price, pct_drop,
       ticker || ' is now dropping ' || printf('%.2f', pct_drop) || '%!' AS message
FROM bw WHERE pct_drop >= 10
