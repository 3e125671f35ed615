-- Each image with the highest version created by its time.
WITH chosen AS (
    SELECT a.listing_id, asset_no, max(version_no) FILTER (v.created_at <= a.created_at) AS version_no,
           max(version_no) AS highest
    FROM listing_asset a LEFT JOIN listing_version v USING (listing_id) GROUP BY ALL
)
SELECT listing_id, asset_no, version_no, price, currency, highest > version_no AS outdated
FROM chosen LEFT JOIN listing_version USING (listing_id, version_no)
