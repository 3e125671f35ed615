-- One wide row per listing.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
galleries AS (
    SELECT listing_id, count(DISTINCT asset_path) AS images, arg_min(asset_path, asset_no) AS cover_path
    FROM listing_asset WHERE asset_path IS NOT NULL GROUP BY ALL
)
SELECT listing_id, version_no, title, price, currency, region_code, region_name, district_name, locality_name,
       postal_code, coalesce(images, 0) AS images, cover_path
FROM latest
LEFT JOIN galleries USING (listing_id)
LEFT JOIN region_dim USING (region_code)
LEFT JOIN district_dim USING (region_code, district_code)
LEFT JOIN locality_dim USING (region_code, district_code, locality_code)
