WITH classified AS (
  SELECT value, received_at AT TIME ZONE 'UTC' AS received_at,
         CASE WHEN value IS NULL OR regexp_matches(value, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') THEN 'blank'
              WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
              WHEN coalesce(json_type(value, '$.id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
                   OR try_cast(json_extract(value, '$.id') AS BIGINT) IS NULL THEN 'no_id'
         END AS reason
  FROM raw_posts)
SELECT date_trunc('hour', received_at) AS window_start,
       count(*) FILTER (WHERE reason IS NULL) AS good, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM classified GROUP BY 1
