-- The loads of page 1.
SELECT snapshot_id, run_id, page_no, observed_at, url, strlen(html) AS html_bytes,
       row_number() OVER (PARTITION BY run_id, page_no ORDER BY observed_at, snapshot_id)::INT AS load_no
FROM (SELECT DISTINCT * FROM search_pages WHERE page_no >= 1 AND page_no < 2)
