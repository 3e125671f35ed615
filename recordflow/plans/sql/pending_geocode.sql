-- The points of versions without a region.
SELECT lng, lat, count(*) AS pending_rows, count(DISTINCT listing_id) AS listings, min(created_at) AS waiting_since,
       (SELECT count(DISTINCT response_id) FROM geocode_responses g WHERE g.lng = v.lng AND g.lat = v.lat) AS attempts
FROM listing_version v WHERE region_code IS NULL AND lng IS NOT NULL AND lat IS NOT NULL GROUP BY lng, lat
