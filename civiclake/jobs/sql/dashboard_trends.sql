-- uses: gold_mart
WITH candidate_rows AS (SELECT * FROM gold_mart WHERE is_lifetime = 0),
periods AS (
    SELECT
        view_id,
        unnest(['year', 'month']) AS grain,
        unnest([strftime(month_start, '%Y'), strftime(month_start, '%Y-%m')]) AS period_label,
        unnest([make_date(year, 1, 1), month_start]) AS period_start,
        total_requests
    FROM {{view_choices}}
    WHERE passes
)
SELECT
    view_id,
    grain,
    period_label,
    period_start,
    sum(total_requests)::BIGINT AS total_requests,
    row_number() OVER (PARTITION BY view_id, grain ORDER BY period_start)::INT AS sort_order
FROM periods
GROUP BY view_id, grain, period_label, period_start
