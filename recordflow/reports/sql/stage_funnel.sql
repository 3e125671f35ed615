-- The records of each run that pass each gate.
WITH records AS (SELECT DISTINCT * FROM listing_records),
usable AS (
    SELECT DISTINCT response_id, lng, lat, CASE WHEN json_valid(body) THEN body END AS doc
    FROM geocode_responses
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.properties') = 'OBJECT'
),
answered AS (SELECT DISTINCT lng, lat, true AS answered FROM usable)
SELECT run_id, count(*) AS records, count(*) FILTER (listing_id IS NOT NULL AND price IS NOT NULL) AS to_versioning,
       count(detail_url) AS to_detail, count(detail_url) FILTER (list_count(asset_urls) > 0) AS with_gallery,
       count(*) FILTER (lng IS NOT NULL AND lat IS NOT NULL) AS to_geocoder, count(answered) AS with_area
FROM records LEFT JOIN answered USING (lng, lat) GROUP BY run_id
