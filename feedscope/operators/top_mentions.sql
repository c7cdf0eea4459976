SELECT m.name AS name, count(*) AS n
FROM (SELECT unnest(entities.user_mentions) AS m FROM posts)
GROUP BY 1 ORDER BY n DESC, name NULLS LAST LIMIT 20
