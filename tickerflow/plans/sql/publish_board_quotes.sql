SELECT poll_id, ticker,
       '{"ticker":' || to_json(ticker) || ',"price":' || coalesce(CAST(price AS VARCHAR), 'null')
       || ',"time":"' || strftime(time, '%Y-%m-%d %H:%M:%S') || '"}' AS value
FROM bq WHERE ticker IN (SELECT ticker FROM watchlist)
