SELECT
    dia_semana,
    es_festivo,
    CAST(hour(inicio) AS INTEGER) AS hour_of_day,
    count(*) AS calls,
    count(*) FILTER (answered) / count(*) AS answer_rate,
    avg(espera_seg) FILTER (answered AND espera_seg >= 0) AS mean_wait,
    quantile_disc(espera_seg, 0.9) FILTER (answered AND espera_seg >= 0) AS p90_wait
FROM (SELECT *, atencion_telefonica_estado = 'Contestada' AS answered FROM fact_atencion_telefonica)
JOIN dim_fecha ON fecha_clave = atencion_telefonica_fecha_clave
WHERE inicio IS NOT NULL AND dia_semana IS NOT NULL AND es_festivo IS NOT NULL
GROUP BY 1, 2, 3
