-- Stored requests as reports see them.
SELECT
    * EXCLUDE (
        channel, request_type, category, subcategory, status, priority,
        department, province, district
    ) REPLACE (
        CASE WHEN isfinite(resolution_hours) AND resolution_hours >= 0 THEN resolution_hours END
            AS resolution_hours,
        CASE WHEN isfinite(cost_soles) THEN abs(cost_soles) END AS cost_soles,
        CASE WHEN satisfaction_rating BETWEEN 1 AND 5 THEN satisfaction_rating END
            AS satisfaction_rating
    ),
    lower(coalesce(COLUMNS('channel|request_type|category|priority|department|province|district'), ''))
        .regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        .regexp_replace('^(nan|none)?$', 'desconocido'),
    lower(coalesce(status, ''))
        .regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        .regexp_replace('^(nan|none)?$', 'desconocido')
        .regexp_replace('^cerrrado$', 'cerrado') AS status
FROM stored_requests
