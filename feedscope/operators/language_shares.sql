WITH t AS (SELECT lang, count(*) AS n FROM posts WHERE lang IS NOT NULL
           GROUP BY lang ORDER BY n DESC, lang LIMIT 10)
SELECT lang, n, n * 100.0 / sum(n) OVER () AS pct FROM t
