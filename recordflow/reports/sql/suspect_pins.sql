-- Each latest pin, as given and with its coordinates exchanged, tested against every edge at its latitude.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
pins AS (
    SELECT listing_id, lng, lat, count(*) OVER (PARTITION BY lng, lat) AS listings_at_pin
    FROM latest WHERE lng IS NOT NULL AND lat IS NOT NULL
),
probes AS (
    SELECT listing_id, false AS swapped, lng AS x, lat AS y FROM pins
    UNION ALL
    SELECT listing_id, true, lat, lng FROM pins
),
rings AS (
    SELECT (region_code, district_code, locality_code) AS area, unnest(flatten(boundary)) AS ring FROM locality_dim
),
edges AS (SELECT area, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
containing AS (
    SELECT listing_id, swapped FROM probes JOIN edges ON y >= least(a[2], b[2]) AND y < greatest(a[2], b[2])
    WHERE isfinite(x) AND x < (b[1] - a[1]) * (y - a[2]) / (b[2] - a[2]) + a[1]
    GROUP BY listing_id, swapped, area HAVING count(*) % 2 = 1
)
SELECT pins.*, CASE WHEN lng = 0 AND lat = 0 THEN 'no_pin'
                    WHEN only_swapped THEN 'swapped'
                    WHEN NOT (abs(lng) <= 180 AND abs(lat) <= 90) THEN 'off_globe'
                    WHEN listings_at_pin >= 5 THEN 'shared'
                    WHEN only_swapped IS NULL THEN 'unmapped' END AS verdict
FROM pins
LEFT JOIN (SELECT listing_id, bool_and(swapped) AS only_swapped FROM containing GROUP BY ALL) USING (listing_id)
WHERE verdict IS NOT NULL
UNION ALL
SELECT listing_id, lng, lat, NULL, if(lng IS NULL AND lat IS NULL, 'missing', 'incomplete')
FROM latest WHERE lng IS NULL OR lat IS NULL
