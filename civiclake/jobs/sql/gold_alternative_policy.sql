-- uses: gold_detail
WITH counted AS (
    SELECT * REPLACE (
        if(status IN ('abierto', 'en_proceso', 'cerrado'), status, 'otros') AS status
    )
    FROM gold_detail
    WHERE status <> 'anulado'
),
periods AS (
    SELECT *, make_date(year, month, 1) AS month_start FROM counted WHERE created_at IS NOT NULL
    UNION ALL
    SELECT * REPLACE (0 AS year, 0 AS month), NULL FROM counted
),
grouped_requests AS (
    SELECT
        *,
        48 AS sla_hours,
        struct_pack(
            year, month, month_start, category, subcategory, request_type, channel, status,
            priority, department, province, district, office_id, office_name, categoria_principal
        ) AS grain
    FROM periods
)
SELECT grain.*, * EXCLUDE grain, if(grain.month = 0, 1, 0) AS is_lifetime
FROM {{service_measures}}
