-- The versions that the records add to the stored history.
WITH records AS (SELECT DISTINCT * FROM listing_records),
latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
storable AS (
    SELECT *, try_cast(round(living_area, 4) AS DECIMAL(12, 4)) AS stored_area,
           row_number() OVER (PARTITION BY listing_id ORDER BY received_at, record_id) AS place
    FROM records
    WHERE listing_id IS NOT NULL AND price IS NOT NULL AND coalesce(abs(round(living_area, 4)) < 100000000, true)
      AND coalesce(least(rooms_total, rooms_bed, rooms_bath) >= -32768, true)
      AND coalesce(greatest(rooms_total, rooms_bed, rooms_bath) <= 32767, true)
),
states AS (
    SELECT listing_id, place, stored_area,
           row(deal_type, title, property_type, price, currency, rooms_total, rooms_bed, rooms_bath) AS state
    FROM storable
    UNION ALL
    SELECT listing_id, 0, living_area,
           row(deal_type, title, property_type, price, currency, rooms_total, rooms_bed, rooms_bath)
    FROM latest
),
compared AS (
    SELECT r.*, (b.place IS NULL OR a.state IS DISTINCT FROM b.state
                 OR r.living_area IS DISTINCT FROM b.stored_area) AS opens
    FROM storable r
    JOIN states a ON a.listing_id = r.listing_id AND a.place = r.place
    LEFT JOIN states b ON b.listing_id = r.listing_id AND b.place = r.place - 1
),
numbered AS (
    SELECT c.*, l.version_no IS NULL AND place = 1 AS is_first,
           coalesce(l.version_no, 0) + sum(opens::INT) OVER (PARTITION BY listing_id ORDER BY place) AS version_no
    FROM compared c LEFT JOIN latest l USING (listing_id)
)
SELECT listing_id, version_no::INT AS version_no, record_id, deal_type, title, property_type, price, currency,
       rooms_total::SMALLINT AS rooms_total, rooms_bed::SMALLINT AS rooms_bed, rooms_bath::SMALLINT AS rooms_bath,
       stored_area AS living_area, detail_url,
       CASE WHEN lat IS NOT NULL THEN lng END AS lng, CASE WHEN lng IS NOT NULL THEN lat END AS lat,
       TIMESTAMP '2024-04-07 03:24:00' AS created_at
FROM numbered WHERE opens AND version_no <= 32767
