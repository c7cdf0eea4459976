WITH r AS (
  SELECT retweeted_status.id AS original_id,
         date_trunc('hour', CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 '
                                 THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END) AS hour_start,
         "user".id AS reposter
  FROM posts WHERE retweeted_status.id IS NOT NULL)
SELECT original_id, hour_start, count(*) AS reposts, count(DISTINCT reposter) AS reposters
FROM r WHERE hour_start IS NOT NULL GROUP BY 1, 2
