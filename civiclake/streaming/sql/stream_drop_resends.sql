SELECT row_id, request_id, received_at
FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (row_id, received_at))) AS line FROM raw_requests)
QUALIFY coalesce(
    received_at - INTERVAL 168 HOUR
        > lag(received_at) OVER (PARTITION BY line ORDER BY received_at, row_id),
    true
)
