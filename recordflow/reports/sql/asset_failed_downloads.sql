-- The images tried at least twice without success.
WITH fetches AS (SELECT DISTINCT * FROM asset_fetches)
SELECT listing_id, asset_url, count(*) AS attempts, count(DISTINCT run_id) AS runs,
       count(*) - count(fetched_ok) AS unknown_outcomes,
       min(requested_at) AS first_tried, max(requested_at) AS last_tried,
       asset_url IN (SELECT asset_url FROM fetches WHERE fetched_ok) AS works_elsewhere
FROM fetches WHERE listing_id IS NOT NULL
GROUP BY listing_id, asset_url HAVING count(*) >= 2 AND count(*) FILTER (fetched_ok) = 0
