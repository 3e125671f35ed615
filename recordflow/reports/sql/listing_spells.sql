-- Each listing's sightings, split at gaps of more than 15 days.
WITH records AS (SELECT DISTINCT * FROM listing_records),
marked AS (
    SELECT *, coalesce(observed_at > lag(observed_at) OVER l + INTERVAL 360 HOURS, true) AS opens
    FROM records WHERE listing_id IS NOT NULL WINDOW l AS (PARTITION BY listing_id ORDER BY observed_at, record_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY listing_id ORDER BY observed_at, record_id)::INT AS spell_no
    FROM marked
)
SELECT listing_id, spell_no, min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS sightings,
       first(price ORDER BY observed_at, record_id) FILTER (price IS NOT NULL) AS first_price,
       last(price ORDER BY observed_at, record_id) FILTER (price IS NOT NULL) AS last_price,
       max(observed_at) + INTERVAL 360 HOURS >= (SELECT max(observed_at) FROM records) AS still_listed
FROM numbered GROUP BY listing_id, spell_no
