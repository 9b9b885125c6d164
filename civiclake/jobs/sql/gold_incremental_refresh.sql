-- uses: silver_upsert
WITH stored_requests AS (SELECT * EXCLUDE merge_action FROM silver_upsert)
SELECT * FROM {{gold_mart}}
