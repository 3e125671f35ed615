-- Every version's period of validity.
WITH starts AS (
    SELECT *, max(created_at) OVER (PARTITION BY listing_id ORDER BY version_no) AS valid_from FROM listing_version
)
SELECT listing_id, version_no, valid_from, lead(valid_from) OVER l AS valid_to,
       lead(version_no) OVER l IS NULL AS is_current, price, currency
FROM starts WINDOW l AS (PARTITION BY listing_id ORDER BY version_no)
