-- uses: category_month_service_levels
SELECT
    month_start, category, total_requests, closed_requests, open_requests, sla_breach_count,
    closure_rate, sla_breach_rate, avg_resolution_hours
FROM category_month_service_levels
