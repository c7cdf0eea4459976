SELECT lower(replace(h.text, 'İ', 'i̇')) AS hashtag, count(*) AS n
FROM (SELECT unnest(entities.hashtags) AS h FROM posts)
GROUP BY 1 ORDER BY n DESC, hashtag NULLS LAST LIMIT 20
