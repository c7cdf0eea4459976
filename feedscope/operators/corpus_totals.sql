SELECT count(*) AS post_count, count(DISTINCT "user".id) AS author_count FROM posts
