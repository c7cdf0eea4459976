WITH rows AS (
  SELECT "user".id AS user_id, retweeted_status IS NOT NULL AS is_repost, CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS ts,
         "user".followers_count AS followers, entities.hashtags AS hs
  FROM posts WHERE "user".id IS NOT NULL),
tags AS (SELECT user_id, count(DISTINCT tag) AS distinct_hashtags FROM (
  SELECT user_id, lower(replace(h.text, 'İ', 'i̇')) AS tag FROM (SELECT user_id, unnest(hs) AS h FROM rows))
  WHERE tag IS NOT NULL GROUP BY user_id)
SELECT r.user_id, count(*) AS posts, count(*) FILTER (WHERE is_repost) AS reposts,
       coalesce(any_value(t.distinct_hashtags), 0) AS distinct_hashtags,
       min(ts) AS first_ts, max(ts) AS last_ts, max(followers) AS max_followers
FROM rows r LEFT JOIN tags t USING (user_id) GROUP BY r.user_id
