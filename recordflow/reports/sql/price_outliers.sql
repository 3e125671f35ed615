-- The listings more than three times off their peers' median unit price.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
offers AS (SELECT *, price / living_area::DOUBLE AS unit_price FROM latest WHERE price > 0 AND living_area > 0),
compared AS (
    SELECT listing_id, unit_price, count(*) OVER p AS peers, median(unit_price) OVER p AS median_unit_price
    FROM offers WINDOW p AS (PARTITION BY region_code, deal_type, property_type, currency)
)
SELECT *, CASE WHEN unit_price > median_unit_price THEN 'high' ELSE 'low' END AS direction
FROM compared WHERE peers >= 5 AND unit_price NOT BETWEEN median_unit_price / 3 AND median_unit_price * 3
