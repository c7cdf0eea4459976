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
dated AS (SELECT *, CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS ts FROM good)
SELECT id, value, received_at, text FROM good WHERE len(list_filter([CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['coronavirus']) THEN 'coronavirus' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['chinese', 'virus']) THEN 'chinese virus' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['covid19']) THEN 'COVID19' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['covid-19']) THEN 'COVID-19' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['novel', 'coronavirus']) THEN 'novel coronavirus' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['lockdown']) THEN 'lockdown' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['covididiots']) THEN 'COVIDIDIOTS' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['social', 'distance']) THEN 'social distance' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['pandemic']) THEN 'pandemic' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['who']) THEN 'WHO' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['hygenic']) THEN 'hygenic' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['quarantine']) THEN 'quarantine' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['isolation']) THEN 'isolation' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['sanitizers']) THEN 'sanitizers' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['contagious']) THEN 'contagious' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['virus']) THEN 'virus' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['toilet', 'rolles']) THEN 'toilet rolles' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['community', 'spread']) THEN 'community spread' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['spread']) THEN 'spread' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['economy']) THEN 'economy' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['recession']) THEN 'recession' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['covid19out']) THEN 'Covid19Out' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['gocorona']) THEN 'gocorona' END], lambda x: x IS NOT NULL)) > 0
