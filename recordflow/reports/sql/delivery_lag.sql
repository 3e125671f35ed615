-- Repeated and late deliveries per job and week.
WITH records AS (
    SELECT record_id, job_name, observed_at, epoch_us(received_at) - epoch_us(observed_at) AS delay, count(*) AS copies
    FROM listing_records GROUP BY ALL
)
SELECT job_name, observed_at::DATE - dayofweek(observed_at)::INT AS week_start, count(*) AS records,
       count(*) FILTER (copies > 1) AS repeated, count(*) FILTER (delay > 3600e6) AS late,
       max(delay) / 1e6 AS longest_delay_s
FROM records GROUP BY ALL
