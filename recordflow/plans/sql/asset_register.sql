-- The images that the successful downloads add to the registry.
WITH images AS (
    SELECT *, listing_id || '/' || sha1(asset_url)
           || regexp_extract(lower(asset_url), '\.(jpg|jpeg|jpe|png|gif|bmp|tif|tiff|ico|svg|webp)$') AS asset_path
    FROM asset_fetches WHERE fetched_ok AND listing_id IS NOT NULL
),
unseen AS (
    SELECT * FROM images ANTI JOIN listing_asset USING (listing_id, asset_path)
    QUALIFY row_number() OVER (PARTITION BY listing_id, asset_path ORDER BY requested_at, asset_pos, fetch_id) = 1
),
numbered AS (
    SELECT *, coalesce((SELECT max(asset_no) FROM listing_asset a WHERE a.listing_id = unseen.listing_id), 0)
              + row_number() OVER (PARTITION BY listing_id ORDER BY requested_at, asset_pos, fetch_id) AS asset_no
    FROM unseen
)
SELECT listing_id, asset_no::INT AS asset_no, asset_path, fetch_id, TIMESTAMP '2024-04-07 03:24:00' AS created_at
FROM numbered WHERE asset_no <= 32767
