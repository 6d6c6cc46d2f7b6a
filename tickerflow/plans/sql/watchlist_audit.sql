, st AS (SELECT ticker, count(*) AS quotes, max(time) AS last_time FROM good GROUP BY ticker)
SELECT w.ticker, w.ticker IN (SELECT ticker FROM listings) AS listed, coalesce(st.quotes, 0) AS quotes, st.last_time
FROM watchlist w LEFT JOIN st ON w.ticker = st.ticker
