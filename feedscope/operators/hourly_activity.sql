WITH d AS (SELECT CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS ts, retweeted_status IS NOT NULL AS r, "user".id AS uid FROM posts)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS posts, count(*) FILTER (WHERE r) AS reposts,
       count(DISTINCT uid) AS authors
FROM d WHERE ts IS NOT NULL GROUP BY 1
