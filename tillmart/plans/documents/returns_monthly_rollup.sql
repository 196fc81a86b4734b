WITH lines AS (
    SELECT
        *,
        if(upper(trim(cod_almacen, ' ')) = 'A1BAC3E0-93D7-4B21-85CE-7F20A6D4B100', 1, 2) AS empresa_clave,
        CAST(date_trunc('month', fecha_documento) AS DATE) AS month_start,
        CASE forma_pago WHEN 1 THEN 'Contado' WHEN 2 THEN 'Credito' ELSE 'Sin forma pago' END AS tipo
    FROM ($return_headers) JOIN ($distinct_lines) USING (cod_documento)
    WHERE fecha_documento IS NOT NULL
)
SELECT
    CAST(3 - grouping(empresa_clave) - grouping(month_start) - grouping(tipo) AS INTEGER) AS depth,
    empresa_clave,
    month_start,
    tipo,
    count(DISTINCT cod_documento) AS documents,
    count(*) AS return_lines,
    coalesce(sum(cantidad * precio_bruto_unidad), 0) AS gross_total,
    coalesce(sum(cantidad * iva_unidad), 0) AS iva_total
FROM lines
GROUP BY ROLLUP (empresa_clave, month_start, tipo)
HAVING count(*) > 0
