SELECT "user".name AS name, "user".screen_name AS screen_name, "user".id AS user_id,
       geo.coordinates[1] AS lat, geo.coordinates[2] AS lon
FROM posts WHERE geo IS NOT NULL
