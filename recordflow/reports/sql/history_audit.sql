-- The listings with gaps, bad stamps or mixed codes.
WITH stamped AS (
    SELECT *, max(created_at) OVER (PARTITION BY listing_id ORDER BY version_no) AS latest_stamp FROM listing_version
)
SELECT listing_id, count(*) AS versions,
       greatest(max(version_no), 0) - count(*) FILTER (version_no >= 1) AS missing_numbers,
       count(*) - count(created_at) AS null_stamps, count(*) FILTER (created_at < latest_stamp) AS backward_stamps,
       count(DISTINCT [region_code, district_code, locality_code]) FILTER (region_code IS NOT NULL) AS area_variants
FROM stamped GROUP BY listing_id
HAVING missing_numbers > 0 OR null_stamps > 0 OR backward_stamps > 0 OR area_variants > 1
