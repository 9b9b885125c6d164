-- uses: request_text, request_values
WITH readings AS (
    SELECT unnest([
        ('created_at', t.created_at, v.created_at = v.created_at),
        ('closed_at', t.closed_at, v.closed_at = v.closed_at),
        ('satisfaction_rating', t.satisfaction_rating, v.satisfaction_rating BETWEEN 1 AND 5),
        ('resolution_hours', t.resolution_hours, v.resolution_hours >= 0),
        ('cost_soles', t.cost_soles, v.cost_soles >= 0),
        ('latitude', t.latitude, v.latitude BETWEEN -19.5 AND -0.5),
        ('longitude', t.longitude, v.longitude BETWEEN -82.5 AND -68),
        ('contact_email', t.contact_email, v.contact_email <> ''),
        ('contact_phone', t.contact_phone, nullif(length(v.phone_digits) = 9, false))
    ]::STRUCT(field_name VARCHAR, text VARCHAR, in_range BOOLEAN)[], recursive := true)
    FROM request_text AS t JOIN request_values AS v USING (row_id)
)
SELECT
    field_name,
    count(r.field_name) - count(text) AS missing_count,
    count(text) FILTER (in_range IS NULL) AS malformed_count,
    count(*) FILTER (NOT in_range) AS out_of_range_count,
    count(*) FILTER (in_range) AS usable_count
FROM unnest([
    'created_at', 'closed_at', 'satisfaction_rating', 'resolution_hours', 'cost_soles',
    'latitude', 'longitude', 'contact_email', 'contact_phone'
]) AS fields(field_name)
LEFT JOIN readings AS r USING (field_name)
GROUP BY field_name
