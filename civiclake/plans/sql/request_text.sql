-- Raw requests with every field trimmed of Unicode white space, and null tokens as nulls.
WITH trimmed AS (
    SELECT
        row_id,
        received_at,
        regexp_replace(
            COLUMNS(* EXCLUDE (row_id, received_at)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        )
    FROM raw_requests
)
SELECT
    row_id,
    received_at,
    nullif(
        regexp_replace(
            COLUMNS(* EXCLUDE (row_id, received_at)), '^(NULL|null|NaN|nan|None|none)$', ''
        ),
        ''
    )
FROM trimmed
