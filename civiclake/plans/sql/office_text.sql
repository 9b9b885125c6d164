-- Raw offices with every field trimmed of Unicode white space, and null tokens as nulls.
WITH trimmed AS (
    SELECT
        row_id,
        regexp_replace(COLUMNS(* EXCLUDE row_id), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw_offices
)
SELECT
    row_id,
    nullif(regexp_replace(COLUMNS(* EXCLUDE row_id), '^(NULL|null|NaN|nan|None|none)$', ''), '')
FROM trimmed
