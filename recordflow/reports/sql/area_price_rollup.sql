-- Unit prices per market segment at every area level.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
offers AS (SELECT *, price / living_area::DOUBLE AS unit_price FROM latest WHERE price > 0 AND living_area > 0)
SELECT CASE grouping(region_code, district_code, locality_code)
           WHEN 0 THEN 'locality' WHEN 1 THEN 'district' WHEN 3 THEN 'region' ELSE 'all' END AS area_level,
       region_code, district_code, locality_code, deal_type, property_type, currency,
       count(*) AS listings, min(price) AS min_price, max(price) AS max_price,
       avg(unit_price) AS mean_unit_price, median(unit_price) AS median_unit_price
FROM offers WHERE region_code || district_code || locality_code IS NOT NULL
GROUP BY deal_type, property_type, currency, ROLLUP (region_code, district_code, locality_code)
