-- Each listing's latest version or newest sighting, whichever is later.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
newer AS (
    SELECT r.*, l.version_no FROM listing_records r LEFT JOIN latest l USING (listing_id)
    WHERE listing_id IS NOT NULL AND r.price IS NOT NULL AND coalesce(created_at < observed_at, true)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY observed_at DESC, record_id DESC) = 1
)
SELECT listing_id, CASE WHEN version_no IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       title, price, currency, detail_url, lng, lat, observed_at AS seen_at
FROM newer
UNION ALL
SELECT listing_id, 'kept', title, price, currency, detail_url, lng, lat, created_at
FROM latest ANTI JOIN newer USING (listing_id)
