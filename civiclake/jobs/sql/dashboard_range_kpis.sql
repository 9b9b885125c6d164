-- uses: normalized_requests
WITH candidate_rows AS (
    SELECT *, year(created_at) AS year, month(created_at) AS month FROM normalized_requests
),
grouped_requests AS (
    SELECT *, 72 AS sla_hours, struct_pack(view_id) AS grain
    FROM {{view_choices}}
    WHERE passes AND (wants.lifetime OR created_at IS NOT NULL)
)
SELECT
    v.view_id,
    m.* EXCLUDE grain REPLACE (
        coalesce(total_requests, 0) AS total_requests,
        coalesce(closed_requests, 0) AS closed_requests,
        coalesce(open_requests, 0) AS open_requests,
        coalesce(sla_breach_count, 0) AS sla_breach_count,
        coalesce(closed_within_sla_count, 0) AS closed_within_sla_count,
        coalesce(high_satisfaction_count, 0) AS high_satisfaction_count,
        coalesce(total_cost_soles, 0) AS total_cost_soles,
        coalesce(high_priority_count, 0) AS high_priority_count
    )
FROM dashboard_views AS v LEFT JOIN {{service_measures}} AS m ON m.grain.view_id = v.view_id
