WITH dt AS (
  SELECT CAST(ts AS DATE) AS day, lower(replace(h.text, 'İ', 'i̇')) AS hashtag FROM (
    SELECT CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS ts, unnest(entities.hashtags) AS h FROM posts)
  WHERE ts IS NOT NULL AND h.text IS NOT NULL),
c AS (SELECT hashtag, day, count(*) AS n FROM dt GROUP BY 1, 2)
SELECT c.hashtag, c.day, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS delta
FROM c LEFT JOIN c p ON p.hashtag = c.hashtag AND p.day = c.day - INTERVAL 1 DAY
