-- The fresh records at least five percent below the fresh record before them.
WITH records AS (SELECT DISTINCT * FROM listing_records),
fresh AS (
    SELECT * FROM records WHERE listing_id IS NOT NULL AND currency IS NOT NULL AND price > 0
    WINDOW earlier AS (PARTITION BY listing_id ORDER BY received_at, record_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(observed_at > max(observed_at) OVER earlier, true)
)
SELECT record_id, listing_id, observed_at, currency, lag(price) OVER l AS old_price, price AS new_price
FROM fresh WINDOW l AS (PARTITION BY listing_id ORDER BY received_at, record_id)
QUALIFY currency = lag(currency) OVER l AND deal_type IS NOT DISTINCT FROM lag(deal_type) OVER l
    AND new_price::HUGEINT * 100 <= old_price::HUGEINT * 95
