SELECT source_id, m.id AS target_id, count(*) AS n
FROM (SELECT "user".id AS source_id, unnest(entities.user_mentions) AS m FROM posts WHERE "user".id IS NOT NULL)
WHERE m.id IS NOT NULL GROUP BY 1, 2
