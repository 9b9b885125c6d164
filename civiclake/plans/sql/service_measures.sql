-- The 18 measures per struct "grain" of grouped_requests, which also gives each row's "sla_hours".
SELECT
    grain,
    count(*) AS total_requests,
    count(*) FILTER (status = 'cerrado') AS closed_requests,
    count(*) FILTER (status IN ('abierto', 'en_proceso')) AS open_requests,
    count(*) FILTER (resolution_hours > sla_hours) AS sla_breach_count,
    count(*) FILTER (status = 'cerrado' AND resolution_hours <= sla_hours)
        AS closed_within_sla_count,
    avg(resolution_hours) AS avg_resolution_hours,
    quantile_cont(resolution_hours, 0.5) AS median_resolution_hours,
    quantile_cont(resolution_hours, 0.9) AS p90_resolution_hours,
    avg(satisfaction_rating) AS avg_satisfaction,
    count(*) FILTER (satisfaction_rating >= 4) AS high_satisfaction_count,
    coalesce(sum(cost_soles), 0) AS total_cost_soles,
    avg(cost_soles) AS avg_cost_soles,
    count(*) FILTER (priority IN ('alta', 'critica')) AS high_priority_count,
    closed_requests / total_requests AS closure_rate,
    sla_breach_count / total_requests AS sla_breach_rate,
    closed_within_sla_count / nullif(closed_requests, 0) AS closed_within_sla_rate,
    high_satisfaction_count / total_requests AS high_satisfaction_rate,
    high_priority_count / total_requests AS high_priority_rate
FROM grouped_requests
GROUP BY grain
