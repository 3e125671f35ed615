-- Each registered path against the paths of all its listing's addresses, as listed and as escaped.
WITH addresses AS (
    SELECT DISTINCT listing_id, asset_url,
           array_to_string(list_transform(regexp_extract_all(asset_url, '(?s).'), lambda c:
               if(regexp_matches(c, '[^!-~]|["<>\\^`{}]'), regexp_replace(hex(c), '(..)', '%\1', 'g'), c)), '') AS escaped
    FROM (SELECT listing_id, unnest(asset_urls) AS asset_url FROM listing_records) WHERE asset_url IS NOT NULL
),
paths AS (
    SELECT listing_id, asset_url, listing_id || '/' || sha1(asset_url)
           || regexp_extract(lower(asset_url), '\.(jpg|jpeg|jpe|png|gif|bmp|tif|tiff|ico|svg|webp)$') AS raw_path,
           listing_id || '/' || sha1(escaped)
           || regexp_extract(lower(escaped), '\.(jpg|jpeg|jpe|png|gif|bmp|tif|tiff|ico|svg|webp)$') AS escaped_path
    FROM addresses
),
traced AS (
    SELECT a.listing_id, asset_no,
           CASE asset_path WHEN raw_path THEN 'raw' WHEN escaped_path THEN 'escaped' ELSE 'unknown' END AS path_form,
           asset_url, raw_path
    FROM listing_asset a LEFT JOIN paths p ON p.listing_id = a.listing_id AND asset_path IN (raw_path, escaped_path)
    QUALIFY row_number() OVER (PARTITION BY a.listing_id, asset_no ORDER BY path_form DESC, asset_url) = 1
)
SELECT *, if(asset_url IS NULL, NULL, min(asset_no) OVER (PARTITION BY listing_id, asset_url)) AS first_no,
       path_form = 'escaped' AND NOT EXISTS (
           FROM listing_asset a WHERE a.listing_id = traced.listing_id AND a.asset_path = traced.raw_path
       ) AS fetched_again
FROM traced
