-- uses: normalized_requests
WITH periods AS (
    SELECT *, unnest([strftime(created_at, '%Y-%m'), 'lifetime']) AS period_label
    FROM normalized_requests
)
SELECT
    category,
    period_label,
    count(*) AS total_requests,
    count(*) FILTER (status = 'cerrado') AS closed_requests,
    count(*) FILTER (status IN ('abierto', 'en_proceso')) / total_requests AS backlog_rate,
    closed_requests * count(*) FILTER (priority IN ('alta', 'critica')) / total_requests
        AS high_impact_closed,
    count(*) FILTER (satisfaction_rating >= 4) / nullif(closed_requests, 0)
        AS high_satisfaction_per_closed,
    coalesce(sum(cost_soles), 0) / total_requests AS cost_per_request,
    coalesce(sum(cost_soles), 0) / nullif(closed_requests, 0) AS cost_per_closed,
    avg(resolution_hours) / 24 AS avg_resolution_days
FROM periods
WHERE period_label IS NOT NULL
GROUP BY category, period_label
