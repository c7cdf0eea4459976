WITH u AS (SELECT unnest(entities.urls) AS e FROM posts),
h AS (SELECT lower(regexp_extract(e.expanded_url, '^(?s:.*?)://([^/?#:]*)', 1)) AS host
      FROM u WHERE contains(e.expanded_url, '://'))
SELECT host, count(*) AS n FROM h WHERE host <> '' GROUP BY host ORDER BY n DESC, host LIMIT 20
