WITH d AS (SELECT CAST(CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS DATE) AS day, retweeted_status IS NOT NULL AS r FROM posts)
SELECT day, count(*) AS posts, count(*) FILTER (WHERE r) AS reposts,
       count(*) FILTER (WHERE r) * 100.0 / count(*) AS repost_pct
FROM d WHERE day IS NOT NULL GROUP BY day
