SELECT ticker, time, prev_close, close,
       CASE WHEN prev_close <> 0 THEN CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS ret
FROM flag WHERE seq > 1
