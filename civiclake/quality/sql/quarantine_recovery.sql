-- uses: checked_requests, request_text, standardize_formats
WITH rejected AS (SELECT row_id, failed_rules FROM checked_requests WHERE NOT is_valid),
raw_requests AS (
    SELECT t.* REPLACE (
        s.request_id AS request_id,
        s.office_id AS office_id,
        regexp_replace(t.created_at, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS created_at,
        regexp_replace(t.closed_at, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS closed_at
    )
    FROM request_text AS t JOIN standardize_formats AS s USING (row_id)
)
SELECT
    row_id,
    request_id,
    office_id,
    created_at,
    rejected.failed_rules AS failed_before,
    repaired.failed_rules AS failed_after,
    is_valid AS recovered
FROM rejected JOIN {{checked_requests}} AS repaired USING (row_id)
