-- uses: request_text
WITH openings AS (
    SELECT request_id, office_id, received_at AS opened_at, received_at + INTERVAL 72 HOUR AS due_at
    FROM request_text
    WHERE request_id IS NOT NULL AND lower(status) IN ('abierto', 'en_proceso')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, row_id) = 1
)
SELECT *
FROM openings AS o
WHERE due_at < (SELECT max(received_at) FROM raw_requests)
    AND NOT EXISTS (
        FROM request_text
        WHERE request_id = o.request_id
            AND lower(status) IN ('cerrado', 'cerrrado', 'anulado')
            AND received_at <= o.due_at
    )
