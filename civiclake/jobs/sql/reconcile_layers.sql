-- uses: checked_requests, ranked_versions, medallion_run
WITH fates AS (
    SELECT
        unnest([coalesce(strftime(c.created_at, '%Y-%m'), 'undated'), 'lifetime']) AS period_label,
        c.is_valid,
        v.place,
        v.cost_soles
    FROM checked_requests AS c LEFT JOIN ranked_versions AS v USING (row_id)
    UNION ALL BY NAME
    SELECT 'lifetime' AS period_label
),
from_rows AS (
    SELECT
        period_label,
        count(is_valid) AS raw_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows,
        count(*) FILTER (place > 1) AS superseded_rows,
        count(*) FILTER (place = 1) AS silver_rows,
        coalesce(sum(abs(cost_soles)) FILTER (place = 1), 0) AS silver_cost
    FROM fates
    GROUP BY period_label
)
SELECT
    r.*,
    count(g.total_requests) AS gold_cells,
    coalesce(sum(g.total_requests), 0)::BIGINT AS gold_requests,
    coalesce(sum(g.total_cost_soles), 0) AS gold_cost,
    raw_rows = rejected_rows + superseded_rows + silver_rows AND silver_rows = gold_requests
        AS balanced
FROM from_rows AS r
LEFT JOIN medallion_run AS g ON period_label = coalesce(strftime(month_start, '%Y-%m'), 'lifetime')
GROUP BY period_label, raw_rows, rejected_rows, superseded_rows, silver_rows, silver_cost
