-- uses: request_text
WITH sightings AS (
    SELECT row_id, request_id, received_at, replace(lower(status), 'cerrrado', 'cerrado') AS state
    FROM request_text
    WHERE request_id IS NOT NULL AND state IN ('abierto', 'en_proceso', 'cerrado', 'anulado')
),
run_starts AS (
    FROM sightings
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY request_id ORDER BY received_at, row_id)
)
SELECT
    row_id,
    request_id,
    lag(state) OVER in_order AS from_status,
    state AS to_status,
    received_at AS changed_at,
    epoch(received_at - lag(received_at) OVER in_order) / 3600 AS hours_in_status,
    from_status IN ('cerrado', 'anulado') AND state IN ('abierto', 'en_proceso') AS is_reopening
FROM run_starts
WINDOW in_order AS (PARTITION BY request_id ORDER BY received_at, row_id)
QUALIFY from_status IS NOT NULL
