-- uses: dashboard_view_export
SELECT
    view_id,
    dimension_name,
    dimension_value,
    sum(total_requests)::BIGINT AS total_requests,
    avg(sla_breach_rate) AS sla_breach_rate
FROM dashboard_view_export UNPIVOT (dimension_value FOR dimension_name IN (category, channel))
GROUP BY ALL
