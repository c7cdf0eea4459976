WITH authors AS (
  SELECT u FROM (
    SELECT "user" AS u,
           row_number() OVER (PARTITION BY "user".id
                              ORDER BY id DESC, "user".followers_count DESC NULLS LAST) AS rn
    FROM posts WHERE "user".id IS NOT NULL)
  WHERE rn = 1),
l AS (SELECT u.profile_use_background_image AS flag, count(*) AS c FROM authors WHERE u.profile_use_background_image IS NOT NULL GROUP BY 1),
r AS (SELECT retweeted_status."user".profile_use_background_image AS flag, count(*) AS c FROM posts
      WHERE retweeted_status."user".profile_use_background_image IS NOT NULL GROUP BY 1),
u AS (SELECT c, flag FROM l UNION SELECT c, flag FROM r)
SELECT flag, CAST(sum(c) AS BIGINT) AS n FROM u GROUP BY flag
