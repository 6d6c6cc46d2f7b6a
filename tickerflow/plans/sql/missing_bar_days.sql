SELECT s.ticker, m.time FROM spans s JOIN mdays m ON m.time > s.lo AND m.time < s.hi
WHERE s.ticker IN (SELECT ticker FROM listings)
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.ticker = s.ticker AND c.time = m.time)
