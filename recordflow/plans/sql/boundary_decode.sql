-- The size and extent of the outline in every usable response.
WITH usable AS (
    SELECT DISTINCT response_id, lng, lat, CASE WHEN json_valid(body) THEN body END AS doc
    FROM geocode_responses
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.properties') = 'OBJECT'
),
outlines AS (
    SELECT response_id, try_cast(doc -> '$.geometry.coordinates' AS DOUBLE[][][][]) AS boundary
    FROM usable WHERE (doc ->> '$.geometry.type') = 'MultiPolygon'
),
spots AS (SELECT *, flatten(flatten(boundary)) AS spots FROM outlines)
SELECT response_id, boundary IS NOT NULL AS accepted, len(boundary)::INT AS polygons,
       len(flatten(boundary))::INT AS rings, len(spots)::INT AS vertices,
       list_min([p[1] FOR p IN spots]) AS min_lng, list_min([p[2] FOR p IN spots]) AS min_lat,
       list_max([p[1] FOR p IN spots]) AS max_lng, list_max([p[2] FOR p IN spots]) AS max_lat
FROM usable LEFT JOIN spots USING (response_id)
