-- uses: silver_requests
WITH offered AS (
    SELECT *, true AS incoming FROM silver_requests
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (satisfaction_rating, resolution_hours, cost_soles, latitude, longitude),
        nullif(COLUMNS('rating|hours|soles|itude')::VARCHAR, 'nan')::DOUBLE,
        false AS incoming
    FROM stored_requests
),
listed AS (
    SELECT *, list_value(UNPACK(COLUMNS(* EXCLUDE incoming)::VARCHAR)) AS record FROM offered
)
SELECT
    * EXCLUDE (incoming, record),
    CASE
        WHEN lead(incoming) OVER best_first IS NULL THEN if(incoming, 'inserted', 'untouched')
        WHEN incoming AND record IS DISTINCT FROM lead(record) OVER best_first THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM listed
WINDOW best_first AS (
    PARTITION BY request_id
    ORDER BY created_at DESC NULLS LAST, list_count(record) DESC, incoming DESC
)
QUALIFY row_number() OVER best_first = 1
