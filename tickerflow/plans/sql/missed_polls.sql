, rng AS (SELECT min(CAST(timezone('UTC', polled_at) AS DATE)) AS lo, max(CAST(timezone('UTC', polled_at) AS DATE)) AS hi FROM board_polls),
slots AS (
  SELECT CAST(d AS DATE) AS day, CAST(h AS INTEGER) AS hour
  FROM rng, generate_series(rng.lo, rng.hi, INTERVAL 1 DAY) s(d), generate_series(3, 8) g(h)
  WHERE isodow(d) <= 5
),
seen AS (SELECT DISTINCT CAST(timezone('UTC', polled_at) AS DATE) AS day, hour(timezone('UTC', polled_at)) AS hour FROM board_polls)
SELECT day, hour FROM slots WHERE (day, hour) NOT IN (SELECT (day, hour) FROM seen)
