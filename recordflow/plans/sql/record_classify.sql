-- Each record against its listing's highest stored version.
WITH records AS (SELECT DISTINCT * FROM listing_records),
latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
)
SELECT record_id, listing_id, l.version_no AS stored_version_no,
       CASE WHEN l.version_no IS NULL THEN 'NEW'
            WHEN r.price = l.price
             AND r.deal_type IS NOT DISTINCT FROM l.deal_type
             AND r.title IS NOT DISTINCT FROM l.title
             AND r.property_type IS NOT DISTINCT FROM l.property_type
             AND r.currency IS NOT DISTINCT FROM l.currency
             AND r.rooms_total IS NOT DISTINCT FROM l.rooms_total
             AND r.rooms_bed IS NOT DISTINCT FROM l.rooms_bed
             AND r.rooms_bath IS NOT DISTINCT FROM l.rooms_bath
             AND r.living_area IS NOT DISTINCT FROM l.living_area THEN 'UNCHANGED'
            ELSE 'CHANGED' END AS status
FROM records r LEFT JOIN latest l USING (listing_id) WHERE listing_id IS NOT NULL
