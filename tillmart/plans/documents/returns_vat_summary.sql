WITH rated AS (
    SELECT l.*, tarifa, abs(CAST(precio_bruto_unidad AS DECIMAL(38, 4)) * coalesce(tarifa, 0) - iva_unidad) AS miss
    FROM ($distinct_lines) l
    LEFT JOIN documento_detalle_impuesto t ON t.cod_documento_detalle = l.cod_documento_detalle AND tarifa >= 0
    QUALIFY 1 = row_number() OVER (PARTITION BY l.cod_documento_detalle ORDER BY miss, tarifa)
)
SELECT
    if(upper(trim(cod_almacen, ' ')) = 'A1BAC3E0-93D7-4B21-85CE-7F20A6D4B100', 1, 2) AS empresa_clave,
    CAST(date_trunc('month', fecha_documento) AS DATE) AS month_start,
    CASE WHEN tarifa > 0 THEN 'Gravado' WHEN tarifa = 0 THEN 'Excento' ELSE 'Excluido' END AS tipo_iva,
    tarifa,
    (miss <= 0.01) IS TRUE AS fits_rate,
    count(*) AS return_lines,
    coalesce(sum(cantidad * precio_bruto_unidad), 0) AS gross_total,
    coalesce(sum(cantidad * iva_unidad), 0) AS iva_total
FROM rated JOIN ($return_headers) USING (cod_documento)
WHERE fecha_documento IS NOT NULL AND estado = 3
GROUP BY 1, 2, 3, 4, 5
