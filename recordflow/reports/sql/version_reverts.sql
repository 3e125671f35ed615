-- The versions that differ from their predecessor but equal an earlier one.
WITH states AS (
    SELECT listing_id, version_no, created_at,
           row(deal_type, title, property_type, price, currency, rooms_total, rooms_bed, rooms_bath, living_area) AS state,
           row_number() OVER (PARTITION BY listing_id ORDER BY version_no) AS place
    FROM listing_version
),
marked AS (
    SELECT *, place = 1 OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY place) AS differs
    FROM states
)
SELECT a.listing_id, a.version_no, max(b.version_no) AS restores_no,
       min(a.place - b.place - 1)::INT AS versions_between
FROM marked a JOIN states b ON a.listing_id = b.listing_id AND a.state IS NOT DISTINCT FROM b.state
WHERE a.differs AND b.place < a.place GROUP BY ALL
