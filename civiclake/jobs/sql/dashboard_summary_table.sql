-- uses: dashboard_view_export
SELECT
    view_id,
    row_number() OVER (
        PARTITION BY view_id
        ORDER BY year, month, category, request_type, channel, status, priority,
            department, province, district, office_id NULLS LAST
    )::INT AS sort_order,
    if(is_lifetime = 1, 'Lifetime', year::VARCHAR) AS year_label,
    if(is_lifetime = 1, '', month::VARCHAR) AS month_label,
    * EXCLUDE (view_id, year, month)
FROM dashboard_view_export
QUALIFY sort_order <= 200
