WITH d AS (
  SELECT source_id, m.id AS target_id, count(*) AS n
  FROM (SELECT "user".id AS source_id, unnest(entities.user_mentions) AS m FROM posts WHERE "user".id IS NOT NULL)
  WHERE m.id IS NOT NULL AND m.id <> source_id GROUP BY 1, 2)
SELECT f.source_id AS account_a, f.target_id AS account_b, f.n AS a_to_b, b.n AS b_to_a
FROM d f JOIN d b ON b.source_id = f.target_id AND b.target_id = f.source_id
WHERE f.source_id < f.target_id
