-- Each locality's surface by the trapezoid rule, and its listings.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
polygons AS (SELECT region_code, district_code, locality_code, unnest(boundary) AS rings FROM locality_dim),
rings AS (SELECT *, unnest(rings) AS r, unnest(range(len(rings))) AS ring_no FROM polygons),
surfaces AS (
    SELECT region_code, district_code, locality_code,
           sum(CASE WHEN ring_no = 0 THEN 1 ELSE -1 END * abs(list_sum([
               radians(r[i + 1][1] - r[i][1]) * (sin(radians(r[i][2])) + sin(radians(r[i + 1][2]))) / 2
               FOR i IN range(1, len(r))]))) * 6371.0088 ^ 2 AS km2
    FROM rings GROUP BY ALL
),
counts AS (SELECT region_code, district_code, locality_code, count(*) AS n FROM latest GROUP BY ALL)
SELECT region_code, district_code, locality_code,
       CASE WHEN boundary IS NOT NULL THEN coalesce(km2, 0) END AS area_km2, coalesce(n, 0) AS listings,
       CASE WHEN km2 > 0 THEN listings / km2 END AS listings_per_km2
FROM locality_dim
LEFT JOIN surfaces USING (region_code, district_code, locality_code)
LEFT JOIN counts USING (region_code, district_code, locality_code)
