-- uses: ranked_versions, checked_requests
WITH runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT last_day(received_at) AS run_date FROM raw_requests)
),
versions AS (
    SELECT run_date, previous_run, request_id, status, record
    FROM runs JOIN ranked_versions ON received_at::DATE <= run_date
    QUALIFY place = min(place) OVER (PARTITION BY run_date, request_id)
),
arrivals AS (
    SELECT run_date, count(*) AS raw_rows, count(*) FILTER (is_valid) AS valid_rows
    FROM runs JOIN checked_requests ON received_at::DATE <= run_date
    GROUP BY run_date
)
SELECT
    a.run_date,
    a.raw_rows,
    a.valid_rows,
    count(v.request_id) AS silver_rows,
    count(*) FILTER (v.status = 'cerrado') AS closed_requests,
    count(v.request_id) - count(p.request_id) AS new_requests,
    count(p.request_id) FILTER (v.record IS DISTINCT FROM p.record) AS changed_requests
FROM arrivals AS a
LEFT JOIN versions AS v ON v.run_date = a.run_date
LEFT JOIN versions AS p ON p.run_date = v.previous_run AND p.request_id = v.request_id
GROUP BY ALL
