SELECT 'covid' AS keyword, count(*) FILTER (WHERE contains(text, 'covid')) AS n FROM posts
UNION ALL
SELECT 'pandemic' AS keyword, count(*) FILTER (WHERE contains(text, 'pandemic')) AS n FROM posts
UNION ALL
SELECT 'masks' AS keyword, count(*) FILTER (WHERE contains(text, 'masks')) AS n FROM posts
UNION ALL
SELECT 'lockdown' AS keyword, count(*) FILTER (WHERE contains(text, 'lockdown')) AS n FROM posts
UNION ALL
SELECT 'stayhome' AS keyword, count(*) FILTER (WHERE contains(text, 'stayhome')) AS n FROM posts
