WITH good AS (
  SELECT value, received_at AT TIME ZONE 'UTC' AS received_at, CAST(json_extract(value, '$.id') AS BIGINT) AS id
  FROM raw_posts
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
    AND try_cast(json_extract(value, '$.id') AS BIGINT) IS NOT NULL),
gone AS (
  SELECT DISTINCT CAST(json_extract(value, '$.delete.status.id') AS BIGINT) AS id FROM raw_posts
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT id, value, received_at FROM good
WHERE id NOT IN (SELECT id FROM gone)
  AND coalesce(try_cast(json_extract(value, '$.retweeted_status.id') AS BIGINT) NOT IN (SELECT id FROM gone), true)
