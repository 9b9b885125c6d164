-- Valid rows after the second cleaning, numbered from each request's best.
-- uses: checked_requests
WITH recleaned AS (
    SELECT
        * EXCLUDE (request_type, category, subcategory, priority, department, province, district)
        REPLACE (
            coalesce(
                resolution_hours,
                CASE WHEN closed_at >= created_at THEN 24 * (closed_at - created_at) END
            ) AS resolution_hours
        ),
        nullif(regexp_replace(
            COLUMNS('request_type|category|priority|department|province|district'),
            '^(null|nan|none)$', ''
        ), '')
    FROM checked_requests
    WHERE is_valid
),
fields AS (
    SELECT
        row_id,
        received_at,
        request_id, citizen_id, office_id, channel, request_type, category, subcategory, created_at,
        closed_at, status, priority, satisfaction_rating, resolution_hours, cost_soles, department,
        province, district, latitude, longitude, contact_email, contact_phone
    FROM recleaned
),
listed AS (
    SELECT *, list_value(UNPACK(COLUMNS(* EXCLUDE (row_id, received_at))::VARCHAR)) AS record
    FROM fields
)
SELECT
    *,
    list_count(record) AS completeness,
    row_number() OVER (
        PARTITION BY request_id ORDER BY created_at DESC, list_count(record) DESC, row_id DESC
    ) AS place
FROM listed
