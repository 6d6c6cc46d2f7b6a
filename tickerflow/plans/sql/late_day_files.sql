SELECT source_file,
       CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT landed_at) AS landings, count(*) AS row_count,
       CAST(timezone('UTC', min(landed_at)) AS DATE) > CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS late
FROM daily_bars WHERE regexp_matches(source_file, '^daily_data/bars_\d{4}-\d{2}-\d{2}\.csv$')
GROUP BY source_file
