SELECT poll_id, ticker, price, floor_price AS floor, ceiling_price AS ceiling,
       CASE WHEN price < floor_price THEN 'below' ELSE 'above' END AS side
FROM bq WHERE price IS NOT NULL AND floor_price IS NOT NULL AND ceiling_price IS NOT NULL
  AND (price < floor_price OR price > ceiling_price)
