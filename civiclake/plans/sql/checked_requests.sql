-- Cleaned requests with their arrival time, broken rules and hours warning.
-- uses: clean_requests, silver_offices
SELECT
    c.*,
    r.received_at,
    concat_ws(
        ',',
        CASE WHEN o.categoria_principal IS NULL THEN 'category_in_oficinas' END,
        CASE WHEN c.channel NOT IN ('web', 'presencial', 'callcenter', 'app', 'email')
            THEN 'channel_allowed' END,
        CASE WHEN c.status = 'cerrado' AND c.closed_at < c.created_at
            THEN 'closed_after_created' END,
        CASE WHEN c.request_id IS NULL THEN 'request_id_not_null' END,
        CASE WHEN NOT regexp_full_match(c.request_id, 'REQ-\d{4,}') THEN 'request_id_pattern' END,
        CASE WHEN (c.request_id || c.office_id || c.created_at || c.status || c.category) IS NULL
            THEN 'required_fields' END,
        CASE WHEN c.status NOT IN ('abierto', 'en_proceso', 'cerrado', 'anulado')
            THEN 'status_allowed' END
    ) AS failed_rules,
    failed_rules = '' AS is_valid,
    coalesce(abs(c.resolution_hours - 24 * (c.closed_at - c.created_at)) > 24, false)
        AS hours_warning
FROM clean_requests AS c
JOIN raw_requests AS r USING (row_id)
LEFT JOIN (SELECT DISTINCT categoria_principal FROM silver_offices) AS o
    ON o.categoria_principal = c.category
