WITH o AS (
  SELECT k AS country, lower(replace(h.text, 'İ', 'i̇')) AS hashtag FROM (
    SELECT place.country AS k, unnest(entities.hashtags) AS h FROM posts WHERE place.country IS NOT NULL)
  WHERE h.text IS NOT NULL),
c AS (SELECT country, hashtag, count(*) AS n FROM o GROUP BY 1, 2),
r AS (SELECT country, hashtag, n, CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, hashtag) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
