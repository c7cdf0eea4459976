SELECT value FROM raw_posts
