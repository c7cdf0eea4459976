SELECT place.country AS country, count(*) AS n FROM posts WHERE place.country IS NOT NULL
GROUP BY 1 ORDER BY n DESC, country LIMIT 10
