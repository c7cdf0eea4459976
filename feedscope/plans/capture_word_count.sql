WITH good AS (
  SELECT value, received_at AT TIME ZONE 'UTC' AS received_at, CAST(json_extract(value, '$.id') AS BIGINT) AS id
  FROM raw_posts
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
    AND try_cast(json_extract(value, '$.id') AS BIGINT) IS NOT NULL),
tokens AS (
  SELECT unnest(json_extract_string(value, '$.entities.hashtags[*].text')) AS token FROM good
  UNION ALL SELECT unnest(json_extract_string(value, '$.entities.urls[*].url')) FROM good),
words AS (SELECT unnest(string_split_regex(token, '[ \r\n]')) AS word FROM tokens WHERE token IS NOT NULL)
SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word
