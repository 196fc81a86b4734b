SELECT
    anio,
    max(conteo) FILTER (estado = 'Contestada') AS contestadas,
    max(conteo) FILTER (estado = 'No contestada') AS no_contestadas
FROM ($calls_by_status_year)
WHERE estado IN ('Contestada', 'No contestada')
GROUP BY anio
