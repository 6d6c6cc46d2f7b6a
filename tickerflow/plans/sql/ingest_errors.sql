, per AS (
  SELECT ticker, max(CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 1 ELSE 0 END) AS inc
  FROM cur GROUP BY ticker
)
SELECT l.ticker AS stock, CASE WHEN p.inc IS NULL THEN 'no data' ELSE 'incomplete bar' END AS error
FROM listings l LEFT JOIN per p ON l.ticker = p.ticker
WHERE p.inc IS NULL OR p.inc = 1
