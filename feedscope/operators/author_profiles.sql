WITH authors AS (
  SELECT u FROM (
    SELECT "user" AS u,
           row_number() OVER (PARTITION BY "user".id
                              ORDER BY id DESC, "user".followers_count DESC NULLS LAST) AS rn
    FROM posts WHERE "user".id IS NOT NULL)
  WHERE rn = 1)
SELECT u.id AS user_id, u.name AS name, u.screen_name AS screen_name, u.location AS location,
       u.verified AS verified, u.followers_count AS followers_count, u.friends_count AS friends_count,
       u.created_at AS account_created_at, u.geo_enabled AS geo_enabled,
       u.profile_use_background_image AS profile_use_background_image
FROM authors
