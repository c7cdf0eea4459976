WITH classified AS (
  SELECT value, received_at AT TIME ZONE 'UTC' AS received_at,
         CASE WHEN value IS NULL OR regexp_matches(value, '^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') THEN 'blank'
              WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
              WHEN coalesce(json_type(value, '$.id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
                   OR try_cast(json_extract(value, '$.id') AS BIGINT) IS NULL THEN 'no_id'
         END AS reason
  FROM raw_posts),
good AS (
  SELECT value, received_at,
         CAST(json_extract(value, '$.id') AS BIGINT) AS id,
         json_extract_string(value, '$.created_at') AS created_at,
         json_extract_string(value, '$.text') AS text,
         json_extract_string(value, '$.lang') AS lang,
         CASE WHEN json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract(value, '$.user.id') AS BIGINT) END AS user_id,
         json_extract_string(value, '$.user.name') AS user_name,
         json_extract_string(value, '$.user.screen_name') AS screen_name,
         try_cast(json_extract(value, '$.user.followers_count') AS BIGINT) AS followers_count,
         coalesce(json_type(value, '$.retweeted_status') = 'OBJECT', false) AS is_repost,
         json_extract_string(value, '$.entities.hashtags[*].text') AS tags,
         json_extract_string(value, '$.entities.user_mentions[*].name') AS mention_names
  FROM classified WHERE reason IS NULL),
dated AS (SELECT *, CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS ts FROM good),
r AS (SELECT user_id, user_name AS name, screen_name, followers_count, id AS snapshot_post_id,
             row_number() OVER (PARTITION BY user_id ORDER BY id DESC, followers_count DESC NULLS LAST) AS rn
      FROM good WHERE user_id IS NOT NULL)
SELECT user_id, name, screen_name, followers_count, snapshot_post_id FROM r WHERE rn = 1
