-- Each point's last usable answer tested against the stored boundary of the locality that it names.
WITH usable AS (
    SELECT DISTINCT response_id, lng, lat, CASE WHEN json_valid(body) THEN body END AS doc
    FROM geocode_responses
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.properties') = 'OBJECT'
),
answers AS (
    SELECT response_id, lng, lat, doc ->> '$.properties.dpto' AS region_code,
           doc ->> '$.properties.distrito' AS district_code, doc ->> '$.properties.barloc' AS locality_code
    FROM usable QUALIFY response_id = max(response_id) OVER (PARTITION BY lng, lat)
),
rings AS (SELECT region_code, district_code, locality_code, unnest(flatten(boundary)) AS ring FROM locality_dim),
edges AS (
    SELECT region_code, district_code, locality_code, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
),
enclosed AS (
    SELECT response_id, true AS is_inside FROM answers JOIN edges USING (region_code, district_code, locality_code)
    WHERE isfinite(lng) AND (a[2] > lat) != (b[2] > lat) AND lng < (b[1] - a[1]) * (lat - a[2]) / (b[2] - a[2]) + a[1]
    GROUP BY response_id HAVING count(*) % 2 = 1
)
SELECT region_code, district_code, locality_code, count(*) AS points, count(is_inside) AS inside,
       CASE WHEN count(boundary) > 0 THEN count(is_inside) / count(*) END AS agreement
FROM answers LEFT JOIN enclosed USING (response_id)
LEFT JOIN locality_dim USING (region_code, district_code, locality_code)
WHERE region_code || district_code || locality_code IS NOT NULL
GROUP BY region_code, district_code, locality_code
