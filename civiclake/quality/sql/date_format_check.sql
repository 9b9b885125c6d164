-- uses: request_text, request_values
WITH readings AS (
    SELECT
        unnest(['created_at', 'closed_at']) AS field_name,
        unnest([t.created_at, t.closed_at]) AS text,
        unnest([v.created_at, v.closed_at]) AS parsed
    FROM request_text AS t JOIN request_values AS v USING (row_id)
),
classified AS (
    SELECT
        field_name,
        CASE
            WHEN text IS NULL THEN 'missing'
            WHEN parsed IS NOT NULL THEN if(length(text) = 10, 'iso_date', 'iso_datetime')
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?')
                THEN 'impossible'
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN 'day_first'
            ELSE 'other'
        END AS date_form
    FROM readings
),
forms AS (
    SELECT
        field_name,
        unnest(['missing', 'iso_date', 'iso_datetime', 'impossible', 'day_first', 'other'])
            AS date_form
    FROM unnest(['created_at', 'closed_at']) AS fields(field_name)
)
SELECT
    field_name,
    date_form,
    count(c.date_form) AS row_count,
    row_count / greatest((SELECT count(*) FROM raw_requests), 1) AS row_share
FROM forms LEFT JOIN classified AS c USING (field_name, date_form)
GROUP BY field_name, date_form
