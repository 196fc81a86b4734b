SELECT
    cod_documento,
    count(inicio) AS calls,
    count(*) FILTER (atencion_telefonica_estado = 'No contestada') AS missed_calls,
    max(inicio) AS last_call_at
FROM ($return_headers)
LEFT JOIN cuenta a USING (cod_cuenta)
LEFT JOIN fact_atencion_telefonica c
    ON c.telefono = a.telefono AND inicio >= fecha_documento - INTERVAL 7 DAY AND inicio < fecha_documento
WHERE fecha_documento IS NOT NULL
GROUP BY cod_documento
