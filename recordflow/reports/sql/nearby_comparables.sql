-- The five nearest offers, found by measuring all pairs of similar latitude.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
placed AS (SELECT * FROM latest WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
pairs AS (
    SELECT a.listing_id, b.listing_id AS neighbour_id, b.price, b.currency,
           2 * 6371008.8 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2))) AS distance_m
    FROM placed a JOIN placed b USING (deal_type, property_type)
    WHERE a.listing_id <> b.listing_id AND abs(a.lat - b.lat) < 0.01
)
SELECT listing_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY round(distance_m * 1000), neighbour_id)::INT AS neighbour_no,
       neighbour_id, distance_m, price, currency
FROM pairs WHERE distance_m <= 1000 QUALIFY neighbour_no <= 5
