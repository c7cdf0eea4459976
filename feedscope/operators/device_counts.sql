SELECT 'Android' AS device, count(*) FILTER (WHERE contains(source, 'and') AND "user".name IS NOT NULL) AS n FROM posts
UNION ALL
SELECT 'iPhone' AS device, count(*) FILTER (WHERE contains(source, 'iphone') AND "user".name IS NOT NULL) AS n FROM posts
UNION ALL
SELECT 'iPad' AS device, count(*) FILTER (WHERE contains(source, 'ipad') AND "user".name IS NOT NULL) AS n FROM posts
UNION ALL
SELECT 'Web App' AS device, count(*) FILTER (WHERE contains(source, 'Web App') AND "user".name IS NOT NULL) AS n FROM posts
