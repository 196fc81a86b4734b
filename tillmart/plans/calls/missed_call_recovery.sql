SELECT
    m.atencion_telefonica_clave,
    a.atencion_telefonica_clave AS recovered_by,
    (epoch_us(a.inicio) - epoch_us(m.inicio)) // 1000000 AS seconds_to_recovery
FROM fact_atencion_telefonica m
LEFT JOIN (FROM fact_atencion_telefonica WHERE atencion_telefonica_estado = 'Contestada') a
    ON a.telefono = m.telefono AND a.inicio > m.inicio AND a.inicio <= m.inicio + INTERVAL 24 HOUR
WHERE m.atencion_telefonica_estado = 'No contestada' AND m.telefono IS NOT NULL AND m.inicio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.atencion_telefonica_clave ORDER BY a.inicio, a.atencion_telefonica_clave) = 1
