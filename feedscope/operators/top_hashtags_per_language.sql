WITH o AS (
  SELECT k AS lang, lower(replace(h.text, 'İ', 'i̇')) AS hashtag FROM (
    SELECT lang AS k, unnest(entities.hashtags) AS h FROM posts WHERE lang IS NOT NULL)
  WHERE h.text IS NOT NULL),
c AS (SELECT lang, hashtag, count(*) AS n FROM o GROUP BY 1, 2),
r AS (SELECT lang, hashtag, n, CAST(row_number() OVER (PARTITION BY lang ORDER BY n DESC, hashtag) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
