-- Each record with the last usable answer for its point.
WITH records AS (SELECT DISTINCT * FROM listing_records),
usable AS (
    SELECT DISTINCT response_id, lng, lat, CASE WHEN json_valid(body) THEN body END AS doc
    FROM geocode_responses
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.properties') = 'OBJECT'
),
answers AS (
    SELECT lng, lat, response_id, doc ->> '$.properties.dpto' AS region_code,
           doc ->> '$.properties.distrito' AS district_code, doc ->> '$.properties.barloc' AS locality_code,
           doc ->> '$.properties.cod_post' AS postal_code
    FROM usable QUALIFY response_id = max(response_id) OVER (PARTITION BY lng, lat)
)
SELECT record_id, listing_id, response_id, region_code, district_code, locality_code, a.postal_code,
       region_code || district_code || locality_code IS NOT NULL AND l.region_code IS NULL AS new_locality
FROM records LEFT JOIN answers a USING (lng, lat)
LEFT JOIN locality_dim l USING (region_code, district_code, locality_code)
WHERE lng IS NOT NULL AND lat IS NOT NULL
