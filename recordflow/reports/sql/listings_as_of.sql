-- Each listing's highest version written by the default moment.
SELECT listing_id, version_no, deal_type, title, property_type, price, currency, rooms_total, rooms_bed, rooms_bath,
       living_area, lng, lat, region_code, district_code, locality_code, created_at
FROM listing_version WHERE created_at <= TIMESTAMP '2023-10-01'
QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
