-- The downloads that ended within ten minutes of a sighting that lists them.
WITH records AS (SELECT DISTINCT * FROM listing_records),
fetches AS (SELECT DISTINCT * FROM asset_fetches)
SELECT record_id, fetch_id, listing_id, asset_url, (epoch_us(fetched_at) - epoch_us(observed_at)) // 1000 AS delay_ms
FROM records JOIN fetches USING (run_id, listing_id)
WHERE fetched_ok AND list_contains(asset_urls, asset_url)
  AND fetched_at BETWEEN observed_at AND observed_at + INTERVAL 10 MINUTES
