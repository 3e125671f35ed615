-- The properties of every response.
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
)
SELECT response_id, doc IS NOT NULL AS usable, region_code, region_name, district_code, district_name,
       locality_code, locality_name, postal_code, geometry_type
FROM (SELECT DISTINCT response_id FROM geocode_responses) LEFT JOIN decoded USING (response_id)
