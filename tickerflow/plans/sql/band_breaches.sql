SELECT ticker, time, prev_close, ma5, CASE WHEN up THEN 'up' ELSE 'down' END AS direction
FROM flag WHERE up OR down
