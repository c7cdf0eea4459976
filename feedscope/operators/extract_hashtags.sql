SELECT id AS post_id, h.text AS token
FROM (SELECT id, unnest(entities.hashtags) AS h FROM posts) WHERE h.text IS NOT NULL
