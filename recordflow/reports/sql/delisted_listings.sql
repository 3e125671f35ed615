-- The stored listings without a sighting in the feed's last 15 days.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
seen AS (SELECT listing_id, max(observed_at) AS last_seen FROM listing_records GROUP BY listing_id)
SELECT listing_id, version_no, deal_type, price, currency, last_seen
FROM latest LEFT JOIN seen USING (listing_id)
WHERE last_seen IS NULL OR last_seen + INTERVAL 360 HOURS < (SELECT max(observed_at) FROM listing_records)
