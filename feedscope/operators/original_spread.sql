SELECT retweeted_status.id AS original_id, max(retweeted_status."user".id) AS author_id,
       count(*) AS reposts, count(DISTINCT "user".id) AS reposters,
       min(CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END) AS first_ts, max(CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END) AS last_ts, max(retweeted_status.retweet_count) AS max_retweet_count
FROM posts WHERE retweeted_status.id IS NOT NULL GROUP BY 1
