-- uses: clean_requests, request_text, request_field_names
WITH originals AS (
    FROM raw_requests
    UNPIVOT INCLUDE NULLS (original FOR field_name IN (COLUMNS(* EXCLUDE (row_id, received_at))))
),
before_cleaning AS (
    FROM request_text UNPIVOT (given FOR field_name IN (COLUMNS(* EXCLUDE (row_id, received_at))))
),
after_cleaning AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM clean_requests)
    UNPIVOT (cleaned FOR field_name IN (COLUMNS(* EXCLUDE row_id)))
)
SELECT
    field_name,
    count(row_id) FILTER (given IS NULL AND cleaned IS NULL) AS still_missing,
    count(cleaned) FILTER (given IS NULL) AS filled,
    count(given) FILTER (cleaned IS NULL) AS nulled,
    count(given) FILTER (
        cleaned <> original AND NOT regexp_matches(field_name, '_at$|rating|hours|soles|itude')
    ) AS rewritten,
    count(row_id) - still_missing - filled - nulled - rewritten AS kept
FROM request_field_names
LEFT JOIN originals USING (field_name)
LEFT JOIN before_cleaning USING (row_id, field_name)
LEFT JOIN after_cleaning USING (row_id, field_name)
GROUP BY field_name
