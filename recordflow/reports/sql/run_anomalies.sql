-- Each run against the runs of its job before it.
WITH runs AS (
    SELECT *, lag(started_at) OVER j AS last_start, lag(finished_at) OVER j AS last_finish,
           list(items_ok::DOUBLE) FILTER (finish_reason = 'finished' AND items_ok IS NOT NULL)
               OVER (j ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS yields
    FROM run_history WINDOW j AS (PARTITION BY job_name ORDER BY run_no)
)
SELECT job_name, run_no, list_median(yields[-8:]) AS usual_items, finish_reason IS DISTINCT FROM 'finished' AS aborted,
       coalesce(items_ok < usual_items / 2, false) AS low_yield,
       coalesce(started_at < last_finish, false) AS overlapped,
       coalesce(started_at > last_start + INTERVAL 192 HOURS, false) AS overdue
FROM runs WHERE aborted OR low_yield OR overlapped OR overdue
