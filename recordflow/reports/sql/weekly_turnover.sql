-- Each job's listings of a week against those of its previous week.
WITH presence AS (
    SELECT DISTINCT job_name, listing_id, observed_at::DATE - dayofweek(observed_at)::INT AS week_start
    FROM listing_records WHERE listing_id IS NOT NULL
),
weeks AS (SELECT job_name, week_start, list(listing_id) AS ids FROM presence GROUP BY ALL),
compared AS (
    SELECT *, coalesce(lag(ids) OVER j, []) AS last_ids,
           coalesce(flatten(list(ids) OVER (j ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier_ids
    FROM weeks WINDOW j AS (PARTITION BY job_name ORDER BY week_start)
)
SELECT job_name, week_start, len(ids) AS active, len(ids) - len(list_intersect(ids, earlier_ids)) AS appeared,
       len(list_intersect(ids, last_ids)) AS stayed, active - appeared - stayed AS came_back,
       len(last_ids) - stayed AS vanished
FROM compared
