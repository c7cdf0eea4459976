SELECT "user".created_at AS account_created_at, count(*) AS n,
       substr(any_value("user".created_at), 1, 10) AS day_label
FROM posts WHERE created_at IS NOT NULL
GROUP BY "user".created_at ORDER BY n DESC, account_created_at NULLS LAST LIMIT 30
