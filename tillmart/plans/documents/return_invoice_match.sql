WITH returned AS (
    SELECT * FROM ($return_headers) JOIN ($distinct_lines) USING (cod_documento)
), sold AS (
    SELECT * FROM ($invoice_headers) JOIN ($distinct_lines) USING (cod_documento)
    WHERE fecha_documento IS NOT NULL
    WINDOW same_moment AS (PARTITION BY cod_cuenta, cod_producto, fecha_documento ORDER BY cod_documento_detalle)
    QUALIFY row_number() OVER same_moment = 1
)
SELECT
    r.cod_documento_detalle,
    s.cod_documento_detalle AS invoice_line,
    CAST(CAST(r.fecha_documento AS DATE) - CAST(s.fecha_documento AS DATE) AS INTEGER) AS days_since,
    CAST(CAST(r.precio_bruto_unidad AS DECIMAL(19, 4)) - s.precio_bruto_unidad AS DECIMAL(19, 4)) AS price_difference
FROM returned r
ASOF LEFT JOIN sold s
    ON s.cod_cuenta = r.cod_cuenta AND s.cod_producto = r.cod_producto AND r.fecha_documento >= s.fecha_documento
