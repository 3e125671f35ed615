-- Every dense cell with all the dense cells it is connected to.
WITH RECURSIVE latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
cells AS (
    SELECT floor(lng * 200)::INT AS x, floor(lat * 200)::INT AS y, count(*) AS n
    FROM latest WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL
),
dense AS (SELECT * FROM cells WHERE n > (SELECT avg(n) FROM cells)),
touching AS (
    SELECT [a.x, a.y] AS a, [b.x, b.y] AS b, b.n AS b_listings
    FROM dense a JOIN dense b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
),
reach AS (
    SELECT x, y, n, [x, y] AS other, n AS other_listings FROM dense
    UNION SELECT x, y, n, b, b_listings FROM reach JOIN touching ON a = other
)
SELECT x AS cell_x, y AS cell_y, n AS listings, min(other)[1] AS hotspot_x, min(other)[2] AS hotspot_y,
       count(*) AS hotspot_cells, sum(other_listings)::BIGINT AS hotspot_listings
FROM reach GROUP BY x, y, n
