SELECT id, created_at, "user".screen_name AS screen_name, text FROM posts
