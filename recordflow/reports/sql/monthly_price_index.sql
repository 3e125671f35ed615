-- Prices as the history stood at the end of each month.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(created_at)), max(created_at), INTERVAL 1 MONTH)) AS month
    FROM listing_version
),
states AS (
    SELECT * FROM months JOIN listing_version ON created_at < month + INTERVAL 1 MONTH
    QUALIFY version_no = max(version_no) OVER (PARTITION BY listing_id, month) AND price > 0
)
SELECT s.month::DATE AS month_start, s.region_code, s.deal_type, s.currency, count(*) AS listings,
       median(s.price::DOUBLE) AS median_price, count(b.price) AS matched,
       exp(avg(ln(s.price / b.price))) AS price_ratio
FROM states s LEFT JOIN states b ON b.listing_id = s.listing_id AND b.month + INTERVAL 1 MONTH = s.month
    AND b.deal_type IS NOT DISTINCT FROM s.deal_type AND b.currency IS NOT DISTINCT FROM s.currency
GROUP BY ALL
