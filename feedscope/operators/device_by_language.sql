WITH d AS (
  SELECT 'Android' AS device, lang FROM posts WHERE contains(source, 'and') AND "user".name IS NOT NULL AND lang IS NOT NULL
UNION ALL
  SELECT 'iPhone' AS device, lang FROM posts WHERE contains(source, 'iphone') AND "user".name IS NOT NULL AND lang IS NOT NULL
UNION ALL
  SELECT 'iPad' AS device, lang FROM posts WHERE contains(source, 'ipad') AND "user".name IS NOT NULL AND lang IS NOT NULL
UNION ALL
  SELECT 'Web App' AS device, lang FROM posts WHERE contains(source, 'Web App') AND "user".name IS NOT NULL AND lang IS NOT NULL)
SELECT device, lang, count(*) AS n FROM d GROUP BY 1, 2
