-- uses: dashboard_cards, dashboard_trends, dashboard_breakdowns
SELECT view_id, 'cards' AS panel, 'all' AS item, measure_name, measure_value
FROM (SELECT view_id, COLUMNS(* EXCLUDE view_id)::DOUBLE FROM dashboard_cards)
UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(* EXCLUDE view_id)))
UNION ALL
SELECT view_id, grain || 'ly', period_label, 'total_requests', total_requests FROM dashboard_trends
UNION ALL
SELECT
    view_id,
    dimension_name,
    dimension_value,
    unnest(['total_requests', 'sla_breach_rate']),
    unnest([total_requests::DOUBLE, sla_breach_rate])
FROM dashboard_breakdowns
