-- uses: normalized_requests
WITH waiting AS (
    SELECT *, (SELECT max(created_at) FROM stored_requests) - created_at AS age
    FROM normalized_requests
    WHERE status IN ('abierto', 'en_proceso') AND office_id IS NOT NULL
)
SELECT
    office_id,
    count(*) AS open_requests,
    count(*) FILTER (priority IN ('alta', 'critica')) AS high_priority_count,
    count(*) FILTER (age <= 3) AS days_0_3,
    count(*) FILTER (age BETWEEN 4 AND 30) AS days_4_30,
    count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_90,
    count(*) FILTER (age > 90) AS days_over_90,
    count(*) - count(age) AS undated,
    first(request_id ORDER BY age DESC, request_id) FILTER (age IS NOT NULL) AS oldest_request_id,
    max(age)::INT AS oldest_age_days
FROM waiting
GROUP BY office_id
