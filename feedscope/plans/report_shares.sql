WITH authors AS (
  SELECT "user" AS u FROM posts WHERE "user".id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "user".id ORDER BY id DESC, "user".followers_count DESC NULLS LAST) = 1),
verified AS (
  SELECT u.name AS label, u.followers_count AS value FROM authors WHERE u.verified AND u.name IS NOT NULL
  ORDER BY u.followers_count DESC NULLS LAST, u.id LIMIT 20),
located AS (
  SELECT u.screen_name AS label, u.followers_count AS value FROM authors WHERE u.location IS NOT NULL
  ORDER BY u.followers_count DESC NULLS LAST, u.id LIMIT 10),
background_pairs AS (
  SELECT u.profile_use_background_image AS flag, count(*) AS c FROM authors WHERE u.profile_use_background_image IS NOT NULL GROUP BY 1
  UNION SELECT retweeted_status."user".profile_use_background_image, count(*) FROM posts WHERE retweeted_status."user".profile_use_background_image IS NOT NULL GROUP BY 1),
geo_pairs AS (
  SELECT u.geo_enabled AS flag, count(*) AS c FROM authors WHERE u.geo_enabled IS NOT NULL GROUP BY 1
  UNION SELECT retweeted_status."user".geo_enabled, count(*) FROM posts WHERE retweeted_status."user".geo_enabled IS NOT NULL GROUP BY 1),
texts AS (
  SELECT text AS label, count(*) AS value FROM posts
  WHERE text IS NOT NULL AND retweeted_status.id IS NOT NULL AND lang = 'en'
  GROUP BY text ORDER BY value DESC, text LIMIT 10),
charts AS (
  SELECT 'verified_authors' AS report, label, value FROM verified
  UNION ALL SELECT 'located_authors', label, value FROM located
  UNION ALL SELECT 'background_image', CAST(flag AS VARCHAR), sum(c) FROM background_pairs GROUP BY flag
  UNION ALL SELECT 'geo_enabled', CAST(flag AS VARCHAR), sum(c) FROM geo_pairs GROUP BY flag
  UNION ALL SELECT 'reposted_texts', label, value FROM texts)
SELECT report, label, CAST(value AS BIGINT) AS value,
       CASE WHEN sum(value) OVER (PARTITION BY report) <> 0 THEN 100.0 * value / sum(value) OVER (PARTITION BY report) END AS pct
FROM charts
