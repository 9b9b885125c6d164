-- One row per table, row and text field, with the text as it is and its trimmed value if present.
WITH cells AS (
    SELECT 'raw' AS source, field_name, original
    FROM raw_requests
    UNPIVOT INCLUDE NULLS (original FOR field_name IN (COLUMNS(* EXCLUDE (row_id, received_at))))
    UNION ALL
    SELECT 'directory', field_name, original
    FROM raw_offices UNPIVOT INCLUDE NULLS (original FOR field_name IN (COLUMNS(* EXCLUDE row_id)))
    UNION ALL
    SELECT 'stored', field_name, original
    FROM stored_requests
    UNPIVOT INCLUDE NULLS (original FOR field_name IN (
        office_id, channel, request_type, category, subcategory, status, priority,
        department, province, district
    ))
)
SELECT
    *,
    nullif(
        regexp_replace(original, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            .regexp_replace('^(NULL|null|NaN|nan|None|none)$', ''),
        ''
    ) AS value
FROM cells
