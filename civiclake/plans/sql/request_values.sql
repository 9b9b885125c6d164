-- Each raw request's times and numbers where they are well formed, and its phone's digits.
-- uses: request_text
WITH shaped AS (
    SELECT
        row_id,
        try_cast(regexp_extract(
            COLUMNS('^(?:created|closed)_at$'),
            '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?$'
        ).regexp_replace('^0000.*', '') AS TIMESTAMP),
        try_cast(regexp_extract(
            COLUMNS('rating|hours|soles|itude'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE),
        contact_email,
        contact_phone
    FROM request_text
)
SELECT
    row_id,
    created_at,
    closed_at,
    (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9 AS elapsed_hours,
    nullif(nullif(COLUMNS('rating|hours|soles|itude'), 'inf'::DOUBLE), '-inf'::DOUBLE),
    CASE
        WHEN regexp_full_match(contact_email, '[^@]+@[^@]+\.[^@]+')
            AND NOT regexp_matches(contact_email, '[\t-\r\x85\pZ]')
        THEN contact_email
    END AS contact_email,
    regexp_replace(contact_phone, '\D', '', 'g') AS phone_digits
FROM shaped
