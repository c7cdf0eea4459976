WITH authors AS (
  SELECT u FROM (
    SELECT "user" AS u,
           row_number() OVER (PARTITION BY "user".id
                              ORDER BY id DESC, "user".followers_count DESC NULLS LAST) AS rn
    FROM posts WHERE "user".id IS NOT NULL)
  WHERE rn = 1)
SELECT CAST(CASE WHEN u.followers_count IS NULL THEN NULL
                 WHEN u.followers_count <= 0 THEN 0
                 ELSE length(CAST(u.followers_count AS VARCHAR)) END AS INTEGER) AS band,
       count(*) AS authors, count(*) FILTER (WHERE u.verified) AS verified
FROM authors GROUP BY 1
