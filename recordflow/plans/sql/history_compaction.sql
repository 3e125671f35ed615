-- The history without versions that changed nothing.
WITH states AS (
    SELECT listing_id, version_no, created_at,
           row(deal_type, title, property_type, price, currency, rooms_total, rooms_bed, rooms_bath, living_area) AS state,
           row_number() OVER (PARTITION BY listing_id ORDER BY version_no) AS place
    FROM listing_version
),
marked AS (
    SELECT *, place = 1 OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY place) AS differs
    FROM states
),
numbered AS (SELECT *, sum(differs::INT) OVER (PARTITION BY listing_id ORDER BY place) AS new_no FROM marked)
SELECT listing_id, new_no::INT AS version_no, min(n.version_no) AS old_version_no, max(n.version_no) AS last_old_no,
       count(*)::INT - 1 AS dropped, first(created_at ORDER BY place) AS created_at
FROM numbered n GROUP BY listing_id, new_no
