WITH lines AS (
    SELECT *, if(precio_bruto_unidad IS NULL OR costo IS NULL, NULL, cantidad) AS units
    FROM (SELECT *, 1 AS side FROM ($invoice_headers) UNION ALL SELECT *, -1 FROM ($return_headers))
    JOIN ($distinct_lines) USING (cod_documento)
    WHERE estado = 3 AND fecha_documento IS NOT NULL AND cod_producto IS NOT NULL
)
SELECT
    CAST(date_trunc('month', fecha_documento) AS DATE) AS month_start,
    cod_producto,
    count(*) - count(units) AS unvalued_lines,
    coalesce(sum(units * precio_bruto_unidad) FILTER (side = 1), 0) AS invoiced,
    coalesce(sum(units * precio_bruto_unidad) FILTER (side = -1), 0) AS returned,
    coalesce(sum(units * costo * side), 0) AS net_cost,
    invoiced - returned - net_cost AS margin,
    if(invoiced > returned, margin / (invoiced - returned), NULL) AS margin_rate
FROM lines
GROUP BY 1, 2
