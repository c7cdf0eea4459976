WITH authors AS (
  SELECT u FROM (
    SELECT "user" AS u,
           row_number() OVER (PARTITION BY "user".id
                              ORDER BY id DESC, "user".followers_count DESC NULLS LAST) AS rn
    FROM posts WHERE "user".id IS NOT NULL)
  WHERE rn = 1),
ranked AS (
  SELECT u.location AS location, u.id AS user_id, u.screen_name AS screen_name,
         u.followers_count AS followers_count,
         CAST(row_number() OVER (PARTITION BY u.location
                                 ORDER BY u.followers_count DESC NULLS LAST, u.id) AS INTEGER) AS rank
  FROM authors WHERE u.location IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10
