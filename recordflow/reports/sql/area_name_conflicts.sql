-- The reported names that differ from the stored ones.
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
stored AS (
    SELECT 'locality' AS area_level, region_code, district_code, locality_code, locality_name AS area_name,
           postal_code, len(flatten(flatten(boundary))) AS vertices
    FROM locality_dim
    UNION ALL SELECT 'district', region_code, district_code, NULL, district_name, NULL, NULL FROM district_dim
    UNION ALL SELECT 'region', region_code, NULL, NULL, region_name, NULL, NULL FROM region_dim
),
offers AS (
    SELECT 'locality' AS area_level, region_code, district_code, locality_code, locality_name AS name, response_id
    FROM decoded
    UNION ALL SELECT 'district', region_code, district_code, NULL, district_name, response_id FROM decoded
    UNION ALL SELECT 'region', region_code, NULL, NULL, region_name, response_id FROM decoded
)
SELECT s.area_level, s.region_code, s.district_code, s.locality_code, name AS reported_name, area_name AS stored_name,
       count(*) AS responses, max(response_id) AS last_response_id,
       coalesce(lower(trim(name, ' ')) = lower(trim(area_name, ' ')), false) AS cosmetic
FROM offers o JOIN stored s ON s.area_level = o.area_level AND s.region_code = o.region_code
        AND s.district_code IS NOT DISTINCT FROM o.district_code
        AND s.locality_code IS NOT DISTINCT FROM o.locality_code
WHERE name IS NOT NULL AND name IS DISTINCT FROM area_name GROUP BY ALL
