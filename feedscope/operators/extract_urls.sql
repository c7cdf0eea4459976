SELECT id AS post_id, u.url AS token
FROM (SELECT id, unnest(entities.urls) AS u FROM posts) WHERE u.url IS NOT NULL
