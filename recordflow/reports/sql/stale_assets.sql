-- The registered images whose path is not among those of their listing's latest gallery.
WITH galleries AS (
    SELECT * FROM listing_records WHERE listing_id IS NOT NULL AND asset_urls IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY observed_at DESC, record_id DESC) = 1
),
spellings AS (
    SELECT listing_id, unnest([asset_url,
           array_to_string(list_transform(regexp_extract_all(asset_url, '(?s).'), lambda c:
               if(regexp_matches(c, '[^!-~]|["<>\\^`{}]'), regexp_replace(hex(c), '(..)', '%\1', 'g'), c)), '')]) AS spelling
    FROM (SELECT listing_id, unnest(asset_urls) AS asset_url FROM galleries)
),
shown AS (
    SELECT listing_id, listing_id || '/' || sha1(spelling)
           || regexp_extract(lower(spelling), '\.(jpg|jpeg|jpe|png|gif|bmp|tif|tiff|ico|svg|webp)$') AS asset_path
    FROM spellings
)
SELECT listing_id, asset_no, asset_path, observed_at AS gallery_seen_at
FROM listing_asset JOIN galleries USING (listing_id) ANTI JOIN shown USING (listing_id, asset_path)
WHERE asset_path IS NOT NULL
