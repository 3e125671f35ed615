-- Null and repeated keys per table.
WITH tables (table_name, keys) AS (
    SELECT 'listing_version', list([listing_id, version_no::VARCHAR]) FROM listing_version
    UNION ALL SELECT 'listing_asset', list([listing_id, asset_no::VARCHAR]) FROM listing_asset
    UNION ALL SELECT 'run_history', list([job_name, run_no::VARCHAR]) FROM run_history
    UNION ALL SELECT 'region_dim', list([region_code]) FROM region_dim
    UNION ALL SELECT 'district_dim', list([region_code, district_code]) FROM district_dim
    UNION ALL SELECT 'locality_dim', list([region_code, district_code, locality_code]) FROM locality_dim
    UNION ALL SELECT 'listing_records', list([run_id::VARCHAR, listing_id]) FROM listing_records
    UNION ALL SELECT 'search_pages', list([run_id::VARCHAR, page_no::VARCHAR]) FROM search_pages
    UNION ALL SELECT 'asset_fetches', list([listing_id, asset_url]) FROM asset_fetches
),
counted AS (
    SELECT table_name, key, list_count(key) < len(key) AS has_null, count(*) AS n
    FROM (SELECT table_name, unnest(keys) AS key FROM tables) GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null AND n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows,
       null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM (SELECT table_name FROM tables) LEFT JOIN counted USING (table_name) GROUP BY table_name
