WITH authors AS (
  SELECT u FROM (
    SELECT "user" AS u,
           row_number() OVER (PARTITION BY "user".id
                              ORDER BY id DESC, "user".followers_count DESC NULLS LAST) AS rn
    FROM posts WHERE "user".id IS NOT NULL)
  WHERE rn = 1)
SELECT u.id AS user_id, u.name AS name, u.friends_count AS friends_count
FROM authors ORDER BY friends_count DESC NULLS LAST, user_id LIMIT 20
