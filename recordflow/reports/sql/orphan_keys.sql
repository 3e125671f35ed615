-- The keys that a child table has and its parent lacks.
WITH orphans (child_table, parent_table, missing_key) AS (
    SELECT 'district_dim', 'region_dim', region_code
    FROM district_dim ANTI JOIN region_dim USING (region_code)
    UNION ALL SELECT 'locality_dim', 'district_dim', region_code || '|' || district_code
    FROM locality_dim ANTI JOIN district_dim USING (region_code, district_code)
    UNION ALL SELECT 'listing_version', 'region_dim', region_code
    FROM listing_version ANTI JOIN region_dim USING (region_code)
    UNION ALL SELECT 'listing_version', 'district_dim', region_code || '|' || district_code
    FROM listing_version ANTI JOIN district_dim USING (region_code, district_code)
    UNION ALL SELECT 'listing_version', 'locality_dim', region_code || '|' || district_code || '|' || locality_code
    FROM listing_version ANTI JOIN locality_dim USING (region_code, district_code, locality_code)
    UNION ALL SELECT 'listing_asset', 'listing_version', listing_id
    FROM listing_asset ANTI JOIN listing_version USING (listing_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
