SELECT ticker, close, date, ma5 FROM flag
WHERE inband AND ticker NOT IN (SELECT ticker FROM ex)
