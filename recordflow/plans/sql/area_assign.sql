-- Each record's point tested against every edge at its latitude.
WITH records AS (SELECT DISTINCT * FROM listing_records),
rings AS (SELECT region_code, district_code, locality_code, unnest(flatten(boundary)) AS ring FROM locality_dim),
edges AS (
    SELECT region_code, district_code, locality_code, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
),
containing AS (
    SELECT lng, lat, region_code, district_code, locality_code
    FROM (SELECT DISTINCT lng, lat FROM records WHERE isfinite(lng) AND isfinite(lat))
    JOIN edges ON lat >= least(a[2], b[2]) AND lat < greatest(a[2], b[2])
    WHERE lng < (b[1] - a[1]) * (lat - a[2]) / (b[2] - a[2]) + a[1]
    GROUP BY ALL HAVING count(*) % 2 = 1
),
located AS (
    SELECT *, count(*) OVER (PARTITION BY lng, lat) AS matches FROM containing
    QUALIFY row_number() OVER (PARTITION BY lng, lat ORDER BY region_code, district_code, locality_code) = 1
)
SELECT record_id, coalesce(matches, 0)::INT AS matches, region_code, district_code, locality_code, postal_code
FROM records LEFT JOIN located USING (lng, lat) LEFT JOIN locality_dim USING (region_code, district_code, locality_code)
WHERE lng IS NOT NULL AND lat IS NOT NULL
