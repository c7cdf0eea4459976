WITH t AS (
  SELECT unnest(entities.hashtags).text AS token FROM posts
  UNION ALL SELECT unnest(entities.urls).url AS token FROM posts)
SELECT token, count(*) AS n FROM t WHERE token IS NOT NULL GROUP BY token
