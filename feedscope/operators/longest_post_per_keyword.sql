SELECT 'covid' AS keyword, arg_min(id, (-length(text), id)) AS post_id, max(CAST(length(text) AS BIGINT)) AS text_length
FROM posts WHERE contains(text, 'covid') HAVING count(*) > 0
UNION ALL
SELECT 'pandemic' AS keyword, arg_min(id, (-length(text), id)) AS post_id, max(CAST(length(text) AS BIGINT)) AS text_length
FROM posts WHERE contains(text, 'pandemic') HAVING count(*) > 0
UNION ALL
SELECT 'masks' AS keyword, arg_min(id, (-length(text), id)) AS post_id, max(CAST(length(text) AS BIGINT)) AS text_length
FROM posts WHERE contains(text, 'masks') HAVING count(*) > 0
UNION ALL
SELECT 'lockdown' AS keyword, arg_min(id, (-length(text), id)) AS post_id, max(CAST(length(text) AS BIGINT)) AS text_length
FROM posts WHERE contains(text, 'lockdown') HAVING count(*) > 0
UNION ALL
SELECT 'stayhome' AS keyword, arg_min(id, (-length(text), id)) AS post_id, max(CAST(length(text) AS BIGINT)) AS text_length
FROM posts WHERE contains(text, 'stayhome') HAVING count(*) > 0
