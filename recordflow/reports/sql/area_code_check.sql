-- The versions whose own locality does not contain their point.
WITH rings AS (SELECT region_code, district_code, locality_code, unnest(flatten(boundary)) AS ring FROM locality_dim),
edges AS (
    SELECT region_code, district_code, locality_code, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
),
containing AS (
    SELECT lng, lat, region_code, district_code, locality_code
    FROM (SELECT DISTINCT lng, lat FROM listing_version WHERE isfinite(lng) AND isfinite(lat))
    JOIN edges ON lat >= least(a[2], b[2]) AND lat < greatest(a[2], b[2])
    WHERE lng < (b[1] - a[1]) * (lat - a[2]) / (b[2] - a[2]) + a[1]
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT listing_id, version_no, region_code, district_code, locality_code,
       CASE WHEN l.region_code IS NULL THEN 'unknown_locality'
            WHEN boundary IS NULL THEN 'no_boundary' ELSE 'outside' END AS verdict
FROM listing_version v
ANTI JOIN containing USING (lng, lat, region_code, district_code, locality_code)
LEFT JOIN locality_dim l USING (region_code, district_code, locality_code)
WHERE lng IS NOT NULL AND lat IS NOT NULL AND v.region_code || v.district_code || v.locality_code IS NOT NULL
