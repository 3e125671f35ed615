-- The steps between stretches of equal price, currency and deal.
WITH stretches AS (
    SELECT * FROM listing_version WHERE price > 0 WINDOW l AS (PARTITION BY listing_id ORDER BY version_no)
    QUALIFY row(price, currency, deal_type) IS DISTINCT FROM lag(row(price, currency, deal_type)) OVER l
),
steps AS (
    SELECT *, lag(price) OVER l AS old_price, lag(created_at) OVER l AS old_since
    FROM stretches WINDOW l AS (PARTITION BY listing_id ORDER BY version_no)
    QUALIFY old_price IS NOT NULL AND row(currency, deal_type) IS NOT DISTINCT FROM lag(row(currency, deal_type)) OVER l
)
SELECT listing_id, version_no, currency, old_price, price AS new_price, (price - old_price) / old_price AS change_ratio,
       (created_at::DATE - old_since::DATE)::INT AS days_at_old_price,
       sum((price < old_price)::INT) OVER (PARTITION BY listing_id ORDER BY version_no)::INT AS cuts_so_far
FROM steps
