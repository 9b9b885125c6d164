WITH compact AS (
    SELECT
        row_id,
        regexp_replace(
            COLUMNS('request_id|office_id|citizen_id|rating|hours|soles|itude'),
            '[\t-\r\x85\pZ]', '', 'g'
        )
    FROM raw_requests
),
listed AS (
    SELECT
        row_id,
        [
            CASE WHEN regexp_full_match(code, '[A-Za-z]+-?\d+') THEN
                upper(regexp_extract(code, '[A-Za-z]+')) || '-'
                || repeat('0', [4, 4, 8][i] - length(regexp_extract(code, '\d+')))
                || regexp_extract(code, '\d+')
            END
            FOR code, i IN [request_id, office_id, citizen_id]
        ] AS codes,
        [
            CASE
                WHEN regexp_matches(x, '\..*,[^.]*$') THEN replace(replace(x, '.', ''), ',', '.')
                WHEN regexp_matches(x, ',.*\.') THEN replace(x, ',', '')
                WHEN regexp_matches(x, ',.*,|\..*\.') THEN regexp_replace(x, '[.,]', '', 'g')
                ELSE replace(x, ',', '.')
            END
            FOR x IN [satisfaction_rating, resolution_hours, cost_soles, latitude, longitude]
        ] AS texts
    FROM compact
),
parsed AS (
    SELECT
        row_id,
        codes,
        [
            CASE WHEN isfinite(n) THEN n END
            FOR n IN [
                try_cast(
                    regexp_extract(x, '^(?:S/)?([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)$', 1)
                    AS DOUBLE
                )
                FOR x IN texts
            ]
        ] AS numbers
    FROM listed
)
SELECT
    row_id,
    codes[1] AS request_id,
    codes[2] AS office_id,
    codes[3] AS citizen_id,
    numbers[1] AS satisfaction_rating,
    numbers[2] AS resolution_hours,
    numbers[3] AS cost_soles,
    numbers[4] AS latitude,
    numbers[5] AS longitude
FROM parsed
