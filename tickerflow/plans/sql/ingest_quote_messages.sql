SELECT message_id, ticker, price, time FROM good
