SELECT l.ticker, s.lo AS first_time, s.hi AS last_time, coalesce(s.bars, 0) AS bars,
       CASE WHEN s.ticker IS NOT NULL THEN
         (SELECT count(*) FROM mdays m WHERE m.time BETWEEN s.lo AND s.hi
            AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.ticker = s.ticker AND c.time = m.time)) END AS missing_days
FROM listings l LEFT JOIN spans s ON l.ticker = s.ticker
