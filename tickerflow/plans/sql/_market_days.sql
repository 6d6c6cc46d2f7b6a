, mdays AS (SELECT DISTINCT time FROM cur WHERE isodow(time) <= 5),
spans AS (SELECT ticker, min(time) AS lo, max(time) AS hi, count(*) AS bars FROM cur GROUP BY ticker)
