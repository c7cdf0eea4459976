WITH good AS (
  SELECT CAST(json_extract(value, '$.id') AS BIGINT) AS id, json_extract_string(value, '$.created_at') AS created_at,
         try_cast(json_extract(value, '$.retweeted_status.id') AS BIGINT) AS copied_id
  FROM raw_posts
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
    AND try_cast(json_extract(value, '$.id') AS BIGINT) IS NOT NULL),
posts AS (
  SELECT id, any_value(copied_id) AS copied_id,
         min(CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END) AS ts
  FROM good GROUP BY id)
SELECT r.id AS repost_id, o.id AS original_id, o.ts AS original_ts, r.ts AS repost_ts, CAST(epoch(r.ts) - epoch(o.ts) AS BIGINT) AS delay_seconds
FROM posts r JOIN posts o ON r.copied_id = o.id AND r.ts BETWEEN o.ts AND o.ts + INTERVAL 7 DAY
