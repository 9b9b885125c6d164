-- uses: normalized_requests
WITH dated AS (
    SELECT *, date_trunc('month', created_at)::DATE AS month_start
    FROM normalized_requests
    WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT
        category,
        unnest((
            SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated
        ))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM dated)
),
filled AS (
    SELECT
        category,
        month_start,
        count(request_id) AS n,
        count(*) FILTER (resolution_hours > 72) AS breaches,
        coalesce(sum(cost_soles), 0) AS spent
    FROM calendar LEFT JOIN dated USING (category, month_start)
    GROUP BY ALL
)
SELECT
    category,
    month_start,
    n AS total_requests,
    n / nullif(lag(n, 1) OVER in_time, 0) - 1 AS month_growth,
    n / nullif(lag(n, 12) OVER in_time, 0) - 1 AS year_growth,
    sum(breaches) OVER (in_time ROWS 2 PRECEDING) / nullif(sum(n) OVER (in_time ROWS 2 PRECEDING), 0)
        AS breach_rate_3m,
    sum(spent) OVER (PARTITION BY category, year(month_start) ORDER BY month_start) AS ytd_cost_soles
FROM filled
WINDOW in_time AS (PARTITION BY category ORDER BY month_start)
