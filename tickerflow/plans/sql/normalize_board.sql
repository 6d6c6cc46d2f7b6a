SELECT poll_id, ticker, price, time FROM bq
