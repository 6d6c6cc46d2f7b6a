SELECT ticker, time, count(*) AS messages, count(DISTINCT price) AS prices
FROM good GROUP BY ticker, time HAVING count(*) > 1
