WITH seen AS (
  SELECT id, "user" AS p FROM posts
  UNION ALL SELECT id, retweeted_status."user" AS p FROM posts),
latest AS (
  SELECT p.geo_enabled AS flag_value,
         row_number() OVER (PARTITION BY p.id ORDER BY id DESC, p.followers_count DESC NULLS LAST) AS rn
  FROM seen WHERE p.id IS NOT NULL)
SELECT flag_value, count(*) AS n FROM latest WHERE rn = 1 AND flag_value IS NOT NULL GROUP BY 1
