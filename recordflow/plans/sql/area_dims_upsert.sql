-- The stored areas and the first acceptable offer of every other.
WITH usable AS (
    SELECT DISTINCT response_id, lng, lat, CASE WHEN json_valid(body) THEN body END AS doc
    FROM geocode_responses
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.properties') = 'OBJECT'
),
decoded AS (
    SELECT *, doc ->> '$.properties.dpto' AS region_code, doc ->> '$.properties.dpto_desc' AS region_name,
           doc ->> '$.properties.distrito' AS district_code, doc ->> '$.properties.dist_desc' AS district_name,
           doc ->> '$.properties.barloc' AS locality_code, doc ->> '$.properties.barloc_desc' AS locality_name,
           doc ->> '$.properties.cod_post' AS postal_code, doc ->> '$.geometry.type' AS geometry_type
    FROM usable
),
outlines AS (
    SELECT response_id, try_cast(doc -> '$.geometry.coordinates' AS DOUBLE[][][][]) AS boundary
    FROM usable WHERE (doc ->> '$.geometry.type') = 'MultiPolygon'
),
stored AS (
    SELECT 'locality' AS area_level, region_code, district_code, locality_code, locality_name AS area_name,
           postal_code, len(flatten(flatten(boundary))) AS vertices
    FROM locality_dim
    UNION ALL SELECT 'district', region_code, district_code, NULL, district_name, NULL, NULL FROM district_dim
    UNION ALL SELECT 'region', region_code, NULL, NULL, region_name, NULL, NULL FROM region_dim
),
offers AS (
    SELECT 'locality' AS area_level, region_code, district_code, locality_code, locality_name AS area_name,
           postal_code, len(flatten(flatten(boundary))) AS vertices, response_id
    FROM decoded JOIN outlines USING (response_id)
    WHERE region_code || district_code || locality_code IS NOT NULL AND boundary IS NOT NULL
    UNION ALL SELECT 'district', region_code, district_code, NULL, district_name, NULL, NULL, response_id
    FROM decoded WHERE region_code || district_code IS NOT NULL
    UNION ALL SELECT 'region', region_code, NULL, NULL, region_name, NULL, NULL, response_id
    FROM decoded WHERE region_code IS NOT NULL
),
inserted AS (
    SELECT o.* FROM offers o ANTI JOIN stored s ON s.area_level = o.area_level AND s.region_code = o.region_code
        AND s.district_code IS NOT DISTINCT FROM o.district_code
        AND s.locality_code IS NOT DISTINCT FROM o.locality_code
    QUALIFY response_id = min(response_id) OVER (PARTITION BY area_level, region_code, district_code, locality_code)
)
SELECT * REPLACE (vertices::INT AS vertices) FROM (FROM inserted UNION ALL SELECT *, NULL FROM stored)
