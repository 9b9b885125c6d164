-- uses: gold_detail
SELECT
    category,
    coalesce(categoria_principal, 'desconocido') AS office_category,
    CASE
        WHEN 'desconocido' IN (category, office_category) THEN 'unknown'
        ELSE if(category = office_category, 'own', 'foreign')
    END AS routing,
    count(*) AS total_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share,
    avg(sla_breach) AS sla_breach_rate,
    avg(resolution_hours) AS avg_resolution_hours,
    avg(satisfaction_rating) AS avg_satisfaction
FROM gold_detail
GROUP BY category, office_category
