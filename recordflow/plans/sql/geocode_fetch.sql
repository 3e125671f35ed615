-- Each pending point with its last usable recorded answer, or else with the reason why it has none.
WITH answers AS (
    SELECT *, coalesce(json_type(try_cast(body AS JSON), '$.properties') = 'OBJECT', false) AS usable,
           if(usable, try_cast(body AS JSON), NULL) AS j
    FROM geocode_responses
    QUALIFY row_number() OVER (PARTITION BY lng, lat ORDER BY usable DESC, response_id DESC) = 1
)
SELECT lng, lat,
       CASE WHEN response_id IS NULL THEN 'not_recorded' WHEN body IS NULL THEN 'load_failed' END AS reject_reason,
       coalesce(usable, false) AS usable,
       j ->> '$.properties.dpto' AS region_code, j ->> '$.properties.dpto_desc' AS region_name,
       j ->> '$.properties.distrito' AS district_code, j ->> '$.properties.dist_desc' AS district_name,
       j ->> '$.properties.barloc' AS locality_code, j ->> '$.properties.barloc_desc' AS locality_name,
       j ->> '$.properties.cod_post' AS postal_code, j ->> '$.geometry.type' AS geometry_type
FROM (SELECT DISTINCT lng, lat FROM listing_version WHERE region_code IS NULL AND lng IS NOT NULL AND lat IS NOT NULL)
LEFT JOIN answers USING (lng, lat)
