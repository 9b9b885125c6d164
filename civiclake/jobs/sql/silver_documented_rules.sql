-- uses: clean_requests, request_text, request_values, silver_offices
WITH repaired AS (
    SELECT
        c.* REPLACE (
            coalesce(c.office_id, CASE WHEN t.office_id IS NOT NULL THEN 'OF-UNK' END) AS office_id,
            CASE WHEN v.elapsed_hours < 0 THEN NULL ELSE c.closed_at END AS closed_at,
            nullif(regexp_extract(v.phone_digits, '^(?:51)?(\d{9})$', 1), '') AS contact_phone
        )
    FROM clean_requests AS c
    JOIN request_text AS t USING (row_id)
    JOIN request_values AS v USING (row_id)
    WHERE NOT coalesce(abs(c.resolution_hours - v.elapsed_hours) > 1, false)
),
recleaned AS (
    SELECT
        * EXCLUDE (request_type, category, subcategory, priority, department, province, district)
        REPLACE (coalesce(resolution_hours, 24 * (closed_at - created_at)) AS resolution_hours),
        nullif(regexp_replace(
            COLUMNS('request_type|category|priority|department|province|district'),
            '^(null|nan|none)$', ''
        ), '')
    FROM repaired
    WHERE regexp_full_match(request_id, 'REQ-\d{4,}')
        AND status IN ('abierto', 'en_proceso', 'cerrado', 'anulado')
        AND coalesce(channel, 'web') IN ('web', 'presencial', 'callcenter', 'app', 'email')
        AND category IN (SELECT categoria_principal FROM silver_offices WHERE office_id IS NOT NULL)
        AND office_id IS NOT NULL
        AND created_at IS NOT NULL
),
scored AS (
    SELECT *, list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS completeness FROM recleaned
)
SELECT
    request_id, citizen_id, office_id, channel, request_type, category, subcategory, created_at,
    closed_at, status, priority, satisfaction_rating, resolution_hours, cost_soles, department,
    province, district, latitude, longitude, contact_email, contact_phone
FROM scored
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY created_at DESC, completeness DESC, row_id DESC
) = 1
