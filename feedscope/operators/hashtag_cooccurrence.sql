WITH t AS (
  SELECT DISTINCT rid, lower(replace(h.text, 'İ', 'i̇')) AS tag FROM (
    SELECT row_number() OVER () AS rid, unnest(entities.hashtags) AS h FROM posts)
  WHERE h.text IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2
