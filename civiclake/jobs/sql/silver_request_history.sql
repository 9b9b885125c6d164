-- uses: ranked_versions
WITH load_days AS (SELECT DISTINCT request_id, received_at::DATE AS valid_from FROM ranked_versions),
held AS (
    SELECT v.*, valid_from
    FROM load_days JOIN ranked_versions AS v USING (request_id)
    WHERE received_at::DATE <= valid_from
    QUALIFY place = min(place) OVER (PARTITION BY request_id, valid_from)
),
states AS (
    FROM held
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY request_id ORDER BY valid_from)
)
SELECT
    * EXCLUDE (row_id, received_at, record, completeness, place),
    lead(valid_from) OVER (PARTITION BY request_id ORDER BY valid_from) AS replaced_on
FROM states
