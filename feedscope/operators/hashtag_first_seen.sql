WITH o AS (
  SELECT id, ts, lower(replace(h.text, 'İ', 'i̇')) AS hashtag FROM (
    SELECT id, CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS ts, unnest(entities.hashtags) AS h FROM posts)
  WHERE ts IS NOT NULL AND h.text IS NOT NULL)
SELECT hashtag, min(ts) AS first_ts, arg_min(id, (ts, id)) AS first_post_id, count(*) AS n
FROM o GROUP BY hashtag
