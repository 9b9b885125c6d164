-- uses: normalized_requests
SELECT
    priority,
    count(*) FILTER (status = 'abierto') AS abierto,
    count(*) FILTER (status = 'en_proceso') AS en_proceso,
    count(*) FILTER (status = 'cerrado') AS cerrado,
    count(*) FILTER (status = 'anulado') AS anulado,
    count(*) - abierto - en_proceso - cerrado - anulado AS otros,
    count(*) AS total_requests
FROM normalized_requests
GROUP BY priority
