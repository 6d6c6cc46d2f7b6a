SELECT ticker, count(*) / (SELECT count(*) FROM good) AS share
FROM good GROUP BY ticker HAVING count(*) / (SELECT count(*) FROM good) >= 0.01
