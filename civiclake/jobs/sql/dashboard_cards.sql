-- uses: dashboard_view_export
SELECT
    view_id,
    coalesce(sum(total_requests), 0)::BIGINT AS total_requests,
    avg(closure_rate) AS closure_rate,
    avg(sla_breach_rate) AS sla_breach_rate,
    avg(avg_resolution_hours) AS avg_resolution_hours,
    avg(avg_satisfaction) AS avg_satisfaction
FROM dashboard_views LEFT JOIN dashboard_view_export USING (view_id)
GROUP BY view_id
