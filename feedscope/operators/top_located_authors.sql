WITH authors AS (
  SELECT u FROM (
    SELECT "user" AS u,
           row_number() OVER (PARTITION BY "user".id
                              ORDER BY id DESC, "user".followers_count DESC NULLS LAST) AS rn
    FROM posts WHERE "user".id IS NOT NULL)
  WHERE rn = 1)
SELECT u.id AS user_id, u.screen_name AS screen_name, u.location AS location, u.followers_count AS followers_count
FROM authors WHERE u.location IS NOT NULL
ORDER BY followers_count DESC NULLS LAST, user_id LIMIT 10
