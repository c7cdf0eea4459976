SELECT id, CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS created_ts, CAST(CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS DATE) AS created_date FROM posts
