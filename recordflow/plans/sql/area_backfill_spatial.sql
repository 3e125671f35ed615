-- Every version's codes after the backfill from stored boundaries.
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
),
located AS (
    SELECT *, count(*) OVER (PARTITION BY lng, lat) AS matches FROM containing
    QUALIFY row_number() OVER (PARTITION BY lng, lat ORDER BY region_code, district_code, locality_code) = 1
),
decisions AS (
    SELECT v.listing_id, v.version_no AS source_version_no, p.*
    FROM listing_version v JOIN located p USING (lng, lat) WHERE v.region_code IS NULL
    QUALIFY v.version_no = max(v.version_no) OVER (PARTITION BY v.listing_id)
)
SELECT listing_id, version_no,
       CASE WHEN source_version_no IS NULL THEN v.region_code ELSE d.region_code END AS region_code,
       CASE WHEN source_version_no IS NULL THEN v.district_code ELSE d.district_code END AS district_code,
       CASE WHEN source_version_no IS NULL THEN v.locality_code ELSE d.locality_code END AS locality_code,
       source_version_no
FROM listing_version v LEFT JOIN decisions d USING (listing_id)
