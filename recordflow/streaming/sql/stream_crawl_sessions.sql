-- Each job's records, split at gaps of more than 30 minutes.
WITH records AS (SELECT DISTINCT * FROM listing_records),
marked AS (
    SELECT *, coalesce(observed_at > lag(observed_at) OVER j + INTERVAL 30 MINUTES, true) AS opens
    FROM records WINDOW j AS (PARTITION BY job_name ORDER BY observed_at)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY job_name ORDER BY observed_at) AS session_no FROM marked)
SELECT job_name, min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS records,
       count(*) FILTER (price IS NOT NULL AND asset_urls IS NOT NULL) AS items_ok, max(page_no) AS last_page
FROM numbered GROUP BY job_name, session_no
