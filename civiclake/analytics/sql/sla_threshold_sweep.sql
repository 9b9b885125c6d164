-- uses: normalized_requests
WITH grouped_requests AS (
    SELECT *, struct_pack(priority, sla_hours) AS grain
    FROM (SELECT *, unnest([24, 48, 72, 96, 120, 168]) AS sla_hours FROM normalized_requests)
)
SELECT
    grain.*,
    total_requests,
    closed_requests,
    sla_breach_count,
    closed_within_sla_count,
    sla_breach_rate,
    closed_within_sla_rate
FROM {{service_measures}}
