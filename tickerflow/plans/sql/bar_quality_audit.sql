, rules AS (
  SELECT ticker, time, 'null_price' AS rule FROM cur WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
  UNION ALL SELECT ticker, time, 'null_volume' FROM cur WHERE volume IS NULL
  UNION ALL SELECT ticker, time, 'nonpositive_price' FROM cur WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
  UNION ALL SELECT ticker, time, 'high_below_low' FROM cur WHERE high < low
  UNION ALL SELECT ticker, time, 'outside_range' FROM cur
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND (open < low OR open > high OR close < low OR close > high)
  UNION ALL SELECT ticker, time, 'negative_volume' FROM cur WHERE volume < 0
  UNION ALL SELECT ticker, time, 'weekend' FROM cur WHERE isodow(time) >= 6
  UNION ALL SELECT ticker, time, 'unlisted' FROM cur WHERE ticker NOT IN (SELECT ticker FROM listings)
)
SELECT ticker, time, rule FROM rules
