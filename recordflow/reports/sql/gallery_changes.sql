-- The addresses that one of two consecutive galleries of a listing holds and the other lacks.
WITH galleries AS (
    SELECT *, lag(asset_urls) OVER (PARTITION BY listing_id ORDER BY observed_at, record_id) AS earlier_urls
    FROM (SELECT DISTINCT * FROM listing_records) WHERE listing_id IS NOT NULL AND asset_urls IS NOT NULL
    QUALIFY earlier_urls IS NOT NULL
),
mentions AS (
    SELECT listing_id, observed_at, record_id, 'added' AS side, unnest(asset_urls) AS asset_url FROM galleries
    UNION
    SELECT listing_id, observed_at, record_id, 'removed', unnest(earlier_urls) FROM galleries
)
SELECT listing_id, observed_at, record_id, min(side) AS change, asset_url
FROM mentions WHERE asset_url IS NOT NULL GROUP BY ALL HAVING count(*) = 1
