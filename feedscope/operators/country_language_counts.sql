SELECT place.country AS country, lang, count(*) AS n FROM posts
WHERE place.country IS NOT NULL AND lang IS NOT NULL GROUP BY 1, 2
