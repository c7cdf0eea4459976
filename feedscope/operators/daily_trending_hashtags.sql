WITH dt AS (
  SELECT CAST(ts AS DATE) AS day, lower(replace(h.text, 'İ', 'i̇')) AS hashtag FROM (
    SELECT CASE WHEN length(created_at) = 30 AND substr(created_at, 20, 7) = ' +0000 ' THEN try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') END AS ts, unnest(entities.hashtags) AS h FROM posts)
  WHERE ts IS NOT NULL AND h.text IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS n FROM dt GROUP BY 1, 2),
r AS (SELECT day, hashtag, n, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
