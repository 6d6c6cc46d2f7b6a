, coded AS (SELECT DISTINCT ticker FROM flag WHERE inband AND ticker NOT IN (SELECT ticker FROM ex)),
both_ AS (
  SELECT coalesce(c.ticker, g.ticker) AS ticker, c.ticker IS NOT NULL AS coded, g.ticker IS NOT NULL AS documented
  FROM coded c FULL OUTER JOIN growth g ON c.ticker = g.ticker
)
SELECT ticker, coded, documented FROM both_ WHERE coded <> documented
