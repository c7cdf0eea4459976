SELECT text, count(*) AS n FROM posts
WHERE text IS NOT NULL AND retweeted_status.id IS NOT NULL AND lang = 'en'
GROUP BY text ORDER BY n DESC, text LIMIT 10
