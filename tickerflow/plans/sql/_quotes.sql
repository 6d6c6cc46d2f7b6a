-- Shared prefix: every distinct topic message decoded into a quote or a
-- reject reason, and the good quotes.  DuckDB dialect.
WITH msg AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data
  FROM quote_messages GROUP BY message_id
),
b AS (
  SELECT message_id, publish_time,
         regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0 AS b64_ok,
         CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0
              THEN try(decode(from_base64(data))) END AS txt
  FROM msg
),
v AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt END AS vtxt FROM b
),
j AS (
  SELECT message_id, publish_time, b64_ok, txt,
         coalesce(json_type(vtxt) = 'OBJECT', false) AS json_ok,
         CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS jtxt
  FROM v
),
f AS (
  SELECT *,
    CASE WHEN json_type(jtxt, '$.ticker') = 'VARCHAR' THEN json_extract_string(jtxt, '$.ticker') END AS tk,
    CASE WHEN json_type(jtxt, '$.price') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(jtxt, '$.price') AS BIGINT)
         WHEN json_type(jtxt, '$.price') = 'DOUBLE'
              AND CAST(json_extract(jtxt, '$.price') AS DOUBLE) = floor(CAST(json_extract(jtxt, '$.price') AS DOUBLE))
              THEN try_cast(CAST(json_extract(jtxt, '$.price') AS DOUBLE) AS BIGINT) END AS px,
    CASE WHEN json_type(jtxt, '$.time') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(jtxt, '$.time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(json_extract_string(jtxt, '$.time'), '%Y-%m-%d %H:%M:%S') END AS tm
  FROM j
),
dec AS (
  SELECT message_id, publish_time,
    CASE WHEN NOT b64_ok THEN 'bad_base64' WHEN txt IS NULL THEN 'bad_utf8' WHEN NOT json_ok THEN 'bad_json'
         WHEN tk IS NULL OR px IS NULL OR tm IS NULL THEN 'bad_fields' END AS reason,
    tk, px, tm
  FROM f
),
good AS (
  SELECT message_id, publish_time, tk AS ticker, px AS price, tm AS time FROM dec WHERE reason IS NULL
),
watched AS (
  SELECT g.*, w.expected_price,
         CAST(w.expected_price - g.price AS DOUBLE) / w.expected_price * 100 AS pct_drop
  FROM good g JOIN watchlist w ON g.ticker = w.ticker
)
