WITH rows AS (
  SELECT CASE WHEN length(created_at) = 30 AND substr(created_at, 4, 1) = ' ' AND substr(created_at, 20, 7) = ' +0000 '
            THEN CAST(try_strptime(substr(created_at, 5, 26), '%b %d %H:%M:%S +0000 %Y') AS DATE) END AS day,
         lang, place.country AS country, "user".id AS account
  FROM posts)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(lang) = 0 THEN 'lang' END,
                                 CASE WHEN grouping(country) = 0 THEN 'country' END), ''), 'total') AS level,
       day, lang, country, count(*) AS posts, count(DISTINCT account) AS accounts
FROM rows GROUP BY CUBE (day, lang, country)
