-- Twelve median rents over the median sale price, both per square metre.
WITH latest AS (
    SELECT * FROM listing_version QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id)
),
medians AS (
    SELECT region_code, district_code, property_type, currency, deal_type, count(*) AS offers,
           median(price / living_area::DOUBLE) AS middle
    FROM latest WHERE price > 0 AND living_area > 0 GROUP BY ALL
)
SELECT region_code, district_code, property_type, currency, r.offers AS rentals, s.offers AS sales,
       r.middle AS unit_rent, s.middle AS unit_price, 12 * r.middle / s.middle AS gross_yield
FROM medians r JOIN medians s USING (region_code, district_code, property_type, currency)
WHERE r.deal_type = 'For Rent' AND s.deal_type = 'For Sale'
