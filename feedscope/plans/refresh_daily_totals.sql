WITH good AS (
  SELECT value, received_at AT TIME ZONE 'UTC' AS received_at, CAST(json_extract(value, '$.id') AS BIGINT) AS id
  FROM raw_posts
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
    AND try_cast(json_extract(value, '$.id') AS BIGINT) IS NOT NULL),
dated AS (
  SELECT value, json_extract_string(value, '$.created_at') AS created,
         CASE WHEN length(created) = 30 AND substr(created, 20, 7) = ' +0000 ' THEN CAST(try_strptime(substr(created, 5, 26), '%b %d %H:%M:%S +0000 %Y') AS DATE) END AS day
  FROM good),
items AS (
  SELECT day, 'hashtag' AS kind, lower(replace(unnest(json_extract_string(value, '$.entities.hashtags[*].text')), 'İ', 'i̇')) AS item FROM dated
  UNION ALL SELECT day, 'mention', unnest(json_extract_string(value, '$.entities.user_mentions[*].name')) FROM dated
  UNION ALL SELECT day, 'language', json_extract_string(value, '$.lang') FROM dated
  UNION ALL SELECT day, 'country', json_extract_string(value, '$.place.country') FROM dated)
SELECT day, kind, item, count(*) AS n FROM items WHERE item IS NOT NULL GROUP BY day, kind, item
