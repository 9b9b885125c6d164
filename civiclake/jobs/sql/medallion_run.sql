-- uses: silver_requests
WITH stored_requests AS (SELECT * FROM silver_requests)
SELECT DATE '2025-07-01' AS run_date, * FROM {{gold_mart}}
