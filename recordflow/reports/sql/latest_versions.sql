-- Each listing's highest version.
SELECT listing_id, version_no, count(*) OVER l AS versions,
       deal_type, title, property_type, price, currency, rooms_total, rooms_bed, rooms_bath, living_area, created_at
FROM listing_version WINDOW l AS (PARTITION BY listing_id) QUALIFY version_no = max(version_no) OVER l
