-- uses: request_text, request_values, office_text
SELECT
    row_id,
    t.request_id,
    t.citizen_id,
    CASE WHEN t.office_id IN (SELECT office_id FROM office_text) THEN t.office_id END AS office_id,
    lower(t.channel) AS channel,
    lower(t.request_type) AS request_type,
    lower(t.category) AS category,
    lower(t.subcategory) AS subcategory,
    v.created_at::DATE AS created_at,
    v.closed_at::DATE AS closed_at,
    regexp_replace(lower(t.status), '^cerrrado$', 'cerrado') AS status,
    lower(t.priority) AS priority,
    CASE WHEN v.satisfaction_rating BETWEEN 1 AND 5 THEN v.satisfaction_rating END
        AS satisfaction_rating,
    CASE
        WHEN v.elapsed_hours < 0 OR v.resolution_hours < 0 THEN NULL
        ELSE coalesce(v.resolution_hours, v.elapsed_hours)
    END AS resolution_hours,
    v.cost_soles,
    lower(t.department) AS department,
    lower(t.province) AS province,
    lower(t.district) AS district,
    CASE WHEN v.latitude BETWEEN -19.5 AND -0.5 THEN v.latitude END AS latitude,
    CASE WHEN v.longitude BETWEEN -82.5 AND -68 THEN v.longitude END AS longitude,
    v.contact_email,
    CASE WHEN length(v.phone_digits) = 9 THEN v.phone_digits END AS contact_phone
FROM request_text AS t
JOIN request_values AS v USING (row_id)
