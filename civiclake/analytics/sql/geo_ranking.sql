-- uses: place_rollup_kpis
SELECT
    place_level,
    department,
    province,
    district,
    total_requests,
    total_requests / (SELECT count(*) FROM stored_requests) AS request_share,
    sla_breach_rate,
    dense_rank() OVER (PARTITION BY place_level ORDER BY total_requests DESC)::INT AS overall_rank,
    dense_rank() OVER (
        PARTITION BY CASE place_level
            WHEN 'district' THEN [department, province] WHEN 'province' THEN [department]
        END
        ORDER BY total_requests DESC
    )::INT AS rank_in_parent
FROM place_rollup_kpis
WHERE place_level <> 'country'
