-- The history that the sightings give in the order they were observed.
WITH records AS (SELECT DISTINCT * FROM listing_records),
storable AS (
    SELECT *, try_cast(round(living_area, 4) AS DECIMAL(12, 4)) AS stored_area,
           row_number() OVER (PARTITION BY listing_id ORDER BY observed_at, page_no, card_pos, record_id) AS place
    FROM records
    WHERE listing_id IS NOT NULL AND price IS NOT NULL AND coalesce(abs(round(living_area, 4)) < 100000000, true)
      AND coalesce(least(rooms_total, rooms_bed, rooms_bath) >= -32768, true)
      AND coalesce(greatest(rooms_total, rooms_bed, rooms_bath) <= 32767, true)
),
states AS (
    SELECT listing_id, place, stored_area,
           row(deal_type, title, property_type, price, currency, rooms_total, rooms_bed, rooms_bath) AS state
    FROM storable
),
compared AS (
    SELECT r.*, (b.place IS NULL OR a.state IS DISTINCT FROM b.state
                 OR r.living_area IS DISTINCT FROM b.stored_area) AS opens
    FROM storable r
    JOIN states a ON a.listing_id = r.listing_id AND a.place = r.place
    LEFT JOIN states b ON b.listing_id = r.listing_id AND b.place = r.place - 1
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY listing_id ORDER BY place) AS version_no FROM compared
)
SELECT listing_id, version_no::INT AS version_no, record_id, deal_type, title, property_type, price, currency,
       rooms_total::SMALLINT AS rooms_total, rooms_bed::SMALLINT AS rooms_bed, rooms_bath::SMALLINT AS rooms_bath,
       stored_area AS living_area, count(*) OVER v AS sightings,
       min(observed_at) OVER v AS first_seen, max(observed_at) OVER v AS last_seen
FROM numbered WINDOW v AS (PARTITION BY listing_id, version_no) QUALIFY opens
