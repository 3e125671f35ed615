-- The registry with every path once per listing, renumbered.
WITH kept AS (
    SELECT *, count(*) OVER p AS copies FROM listing_asset WHERE asset_path IS NOT NULL
    WINDOW p AS (PARTITION BY listing_id, asset_path) QUALIFY asset_no = min(asset_no) OVER p
)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY kept.asset_no)::INT AS asset_no,
       kept.asset_no AS old_asset_no, asset_path, created_at, copies
FROM kept
