-- The checksums that were saved under more than one path.
WITH saved AS (
    SELECT DISTINCT checksum, listing_id, listing_id || '/' || sha1(asset_url)
           || regexp_extract(lower(asset_url), '\.(jpg|jpeg|jpe|png|gif|bmp|tif|tiff|ico|svg|webp)$') AS asset_path
    FROM asset_fetches WHERE fetched_ok AND listing_id IS NOT NULL AND checksum IS NOT NULL
)
SELECT checksum, count(*) AS files, count(DISTINCT listing_id) AS listings, min(asset_path) AS keeper_path
FROM saved GROUP BY checksum HAVING count(*) > 1
