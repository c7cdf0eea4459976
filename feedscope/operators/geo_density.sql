WITH g AS (SELECT geo.coordinates[1] AS lat, geo.coordinates[2] AS lon FROM posts)
SELECT CAST(floor(lat / 10) AS BIGINT) AS lat_cell, CAST(floor(lon / 10) AS BIGINT) AS lon_cell, count(*) AS n
FROM g WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
