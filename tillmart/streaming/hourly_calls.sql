SELECT
    date_trunc('hour', inicio) AS hour_start,
    count(*) AS calls,
    count(*) FILTER (atencion_telefonica_estado = 'Contestada') AS contestadas,
    count(*) FILTER (atencion_telefonica_estado = 'No contestada') AS no_contestadas
FROM fact_atencion_telefonica
WHERE inicio IS NOT NULL
GROUP BY hour_start
