-- The gallery images that the registry lacks.
WITH records AS (SELECT DISTINCT * FROM listing_records),
mentions AS (
    SELECT listing_id, record_id, received_at, unnest(asset_urls) AS asset_url,
           unnest(range(len(asset_urls))) AS asset_pos
    FROM records
),
images AS (
    SELECT listing_id, asset_url, listing_id || '/' || sha1(asset_url)
           || regexp_extract(lower(asset_url), '\.(jpg|jpeg|jpe|png|gif|bmp|tif|tiff|ico|svg|webp)$') AS asset_path,
           count(DISTINCT record_id) AS sightings, first(record_id ORDER BY received_at, record_id) AS record_id,
           first(asset_pos ORDER BY received_at, record_id, asset_pos)::INT AS asset_pos
    FROM mentions WHERE listing_id IS NOT NULL AND asset_url IS NOT NULL GROUP BY listing_id, asset_url
)
SELECT * FROM images ANTI JOIN listing_asset USING (listing_id, asset_path)
