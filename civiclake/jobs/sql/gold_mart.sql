-- uses: gold_detail
WITH periods AS (
    SELECT *, make_date(year, month, 1) AS month_start FROM gold_detail WHERE created_at IS NOT NULL
    UNION ALL
    SELECT * REPLACE (0 AS year, 0 AS month), NULL FROM gold_detail
),
grouped_requests AS (
    SELECT
        *,
        72 AS sla_hours,
        struct_pack(
            year, month, month_start, category, request_type, channel, status, priority,
            department, province, district, office_id, office_name, categoria_principal
        ) AS grain
    FROM periods
)
SELECT grain.*, * EXCLUDE grain, if(grain.month = 0, 1, 0) AS is_lifetime
FROM {{service_measures}}
