-- uses: normalized_requests, silver_offices
SELECT
    request_id, citizen_id, office_id, request_type, category, subcategory, channel, status,
    priority, department, province, district, created_at, closed_at,
    coalesce(year(created_at), 0)::INT AS year,
    coalesce(month(created_at), 0)::INT AS month,
    coalesce(week(created_at), 0)::INT AS week,
    resolution_hours, cost_soles, satisfaction_rating, office_name, categoria_principal,
    if(status = 'cerrado', 1, 0) AS is_closed,
    if(resolution_hours > 72, 1, 0) AS sla_breach,
    floor(resolution_hours / 24 * 100 + 0.5) / 100 AS resolution_days
FROM normalized_requests
LEFT JOIN silver_offices USING (office_id)
