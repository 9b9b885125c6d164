SELECT column_name AS field_name
FROM (DESCRIBE raw_requests)
WHERE column_name NOT IN ('row_id', 'received_at')
