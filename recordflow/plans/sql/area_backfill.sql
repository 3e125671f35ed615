-- Every version's codes after the backfill from geocoder answers.
WITH usable AS (
    SELECT DISTINCT response_id, lng, lat, CASE WHEN json_valid(body) THEN body END AS doc
    FROM geocode_responses
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.properties') = 'OBJECT'
),
answers AS (
    SELECT lng, lat, response_id, doc ->> '$.properties.dpto' AS region_code,
           doc ->> '$.properties.distrito' AS district_code, doc ->> '$.properties.barloc' AS locality_code,
           doc ->> '$.properties.cod_post' AS postal_code
    FROM usable QUALIFY response_id = max(response_id) OVER (PARTITION BY lng, lat)
),
decisions AS (
    SELECT v.listing_id, v.version_no AS source_version_no, p.*
    FROM listing_version v JOIN answers p USING (lng, lat) WHERE v.region_code IS NULL
    QUALIFY v.version_no = max(v.version_no) OVER (PARTITION BY v.listing_id)
)
SELECT listing_id, version_no,
       CASE WHEN source_version_no IS NULL THEN v.region_code ELSE d.region_code END AS region_code,
       CASE WHEN source_version_no IS NULL THEN v.district_code ELSE d.district_code END AS district_code,
       CASE WHEN source_version_no IS NULL THEN v.locality_code ELSE d.locality_code END AS locality_code,
       response_id
FROM listing_version v LEFT JOIN decisions d USING (listing_id)
