-- The pairs of localities with an edge in common.
WITH rings AS (SELECT region_code, district_code, locality_code, unnest(flatten(boundary)) AS ring FROM locality_dim),
edges AS (
    SELECT region_code, district_code, locality_code, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
),
undirected AS (SELECT DISTINCT * REPLACE (least(a, b) AS a, greatest(a, b) AS b) FROM edges WHERE a <> b)
SELECT l.region_code, l.district_code, l.locality_code, o.region_code AS other_region_code,
       o.district_code AS other_district_code, o.locality_code AS other_locality_code, count(*) AS shared_edges,
       sum(2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b[2] - a[2]) / 2) ^ 2
               + cos(radians(a[2])) * cos(radians(b[2])) * sin(radians(b[1] - a[1]) / 2) ^ 2)))) AS border_m
FROM undirected l JOIN undirected o USING (a, b)
WHERE [l.region_code, l.district_code, l.locality_code] <> [o.region_code, o.district_code, o.locality_code]
GROUP BY ALL
