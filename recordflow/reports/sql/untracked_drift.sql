-- Each listing's last record against its latest version, in pin and link.
WITH stored AS (
    SELECT listing_id, version_no, detail_url,
           CASE WHEN lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN [lng, lat] END AS a
    FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
seen AS (
    SELECT listing_id, record_id, detail_url,
           CASE WHEN lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN [lng, lat] END AS b
    FROM listing_records
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT listing_id, version_no, record_id,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN
           2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b[2] - a[2]) / 2) ^ 2
               + cos(radians(a[2])) * cos(radians(b[2])) * sin(radians(b[1] - a[1]) / 2) ^ 2))) END AS moved_m,
       coalesce(stored.detail_url <> seen.detail_url, false) AS link_changed
FROM stored JOIN seen USING (listing_id) WHERE moved_m > 100 OR link_changed
