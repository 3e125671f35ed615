-- Everything each listing reaches through pictures that at most 20 listings hold.
WITH RECURSIVE holders AS (
    SELECT DISTINCT checksum, listing_id FROM asset_fetches
    WHERE fetched_ok AND listing_id IS NOT NULL AND checksum IS NOT NULL
),
links AS (SELECT * FROM holders QUALIFY count(*) OVER (PARTITION BY checksum) <= 20),
edges AS (SELECT DISTINCT a.listing_id AS a, b.listing_id AS b FROM links a JOIN links b USING (checksum)),
reach AS (
    SELECT listing_id, listing_id AS other FROM holders
    UNION SELECT listing_id, b FROM reach JOIN edges ON a = other
)
SELECT listing_id, min(other) AS property_id, count(*) AS listings FROM reach GROUP BY ALL
