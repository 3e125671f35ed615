-- The counters and next number of every run in the feed.
WITH records AS (SELECT DISTINCT * FROM listing_records),
fetches AS (SELECT DISTINCT * FROM asset_fetches),
runs AS (
    SELECT job_name, run_id, count(*) FILTER (price IS NOT NULL AND asset_urls IS NOT NULL) AS items_ok,
           min(observed_at) AS started_at, max(received_at) AS finished_at
    FROM records GROUP BY ALL
)
SELECT job_name,
       (coalesce((SELECT max(run_no) FROM run_history h WHERE h.job_name = r.job_name), 0)
        + row_number() OVER (PARTITION BY job_name ORDER BY started_at, run_id))::INT AS run_no,
       run_id, items_ok::INT AS items_ok,
       (SELECT count(*) FROM fetches f WHERE f.run_id = r.run_id AND fetched_ok)::INT AS files_ok,
       'finished' AS finish_reason, started_at, finished_at
FROM runs r
