-- One row per field that differs from the version before.
WITH fields AS (
    SELECT listing_id, version_no, 'deal_type' AS field_name, deal_type::VARCHAR AS new_value FROM listing_version
    UNION ALL SELECT listing_id, version_no, 'title', title::VARCHAR FROM listing_version
    UNION ALL SELECT listing_id, version_no, 'property_type', property_type::VARCHAR FROM listing_version
    UNION ALL SELECT listing_id, version_no, 'price', price::VARCHAR FROM listing_version
    UNION ALL SELECT listing_id, version_no, 'currency', currency::VARCHAR FROM listing_version
    UNION ALL SELECT listing_id, version_no, 'rooms_total', rooms_total::VARCHAR FROM listing_version
    UNION ALL SELECT listing_id, version_no, 'rooms_bed', rooms_bed::VARCHAR FROM listing_version
    UNION ALL SELECT listing_id, version_no, 'rooms_bath', rooms_bath::VARCHAR FROM listing_version
    UNION ALL SELECT listing_id, version_no, 'living_area', living_area::VARCHAR FROM listing_version
)
SELECT listing_id, version_no, field_name, lag(version_no) OVER f AS previous_no,
       lag(new_value) OVER f AS old_value, new_value
FROM fields WINDOW f AS (PARTITION BY listing_id, field_name ORDER BY version_no)
QUALIFY previous_no IS NOT NULL AND old_value IS DISTINCT FROM new_value
