SELECT ticker, arg_min_null(close, time) AS first_close, arg_max_null(close, time) AS last_close,
       CASE WHEN arg_min_null(close, time) <> 0
            THEN CAST(arg_max_null(close, time) - arg_min_null(close, time) AS DOUBLE) / arg_min_null(close, time) * 100 END AS change_pct,
       max(high) AS high, min(low) AS low, sum(volume) AS volume, count(*) AS bars
FROM hist GROUP BY ticker
