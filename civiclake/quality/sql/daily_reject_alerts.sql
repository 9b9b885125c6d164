-- uses: checked_requests
WITH loads AS (
    SELECT
        received_at::DATE AS received_date,
        count(*) AS total_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows
    FROM checked_requests
    GROUP BY ALL
),
rates AS (
    SELECT
        *,
        rejected_rows / total_rows AS reject_rate,
        (
            SELECT sum(rejected_rows) / sum(total_rows)
            FROM loads WHERE d.received_date - received_date BETWEEN 1 AND 28
        ) AS baseline_rate
    FROM loads AS d
)
SELECT
    *,
    baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / total_rows) AS upper_limit,
    coalesce(reject_rate > upper_limit + 1e-9, false) AS is_alert
FROM rates
