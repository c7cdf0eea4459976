WITH g AS (SELECT id, geo.coordinates[1] AS lat, geo.coordinates[2] AS lon FROM posts WHERE geo IS NOT NULL)
SELECT id, lat, lon,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN
         'POINT (' || CAST(round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 18)), 8) AS DECIMAL(38, 8)) || ' '
                   || CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18)), 8) AS DECIMAL(38, 8)) || ')' END AS wkt
FROM g
