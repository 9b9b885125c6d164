-- uses: normalized_requests
SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    count(*) AS total_requests,
    count(*) FILTER (status = 'cerrado') AS closed_requests,
    count(*) FILTER (resolution_hours > 72) AS sla_breach_count,
    closed_requests / total_requests AS closure_rate,
    sla_breach_count / total_requests AS sla_breach_rate
FROM normalized_requests
WHERE created_at IS NOT NULL
GROUP BY month_start
