, rev AS (
  SELECT ticker, time,
         count(DISTINCT (open, high, low, close, volume)) AS versions,
         count(DISTINCT landed_at) AS landings
  FROM daily_bars GROUP BY ticker, time
)
SELECT r.ticker, r.time, r.versions, r.landings, c.close AS current_close
FROM rev r JOIN cur c ON r.ticker = c.ticker AND r.time = c.time WHERE r.versions > 1
