-- uses: silver_requests
WITH grouped_requests AS (
    SELECT
        * REPLACE (abs(cost_soles) AS cost_soles),
        72 AS sla_hours,
        {month_start: date_trunc('month', created_at)::DATE, category: category} AS grain
    FROM silver_requests
)
SELECT grain.*, * EXCLUDE grain FROM {{service_measures}}
