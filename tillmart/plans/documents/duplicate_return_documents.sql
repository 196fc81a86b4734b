WITH contents AS (
    SELECT
        cod_documento,
        cod_cuenta,
        fecha_documento,
        count(*) AS return_lines,
        list({'product': cod_producto, 'units': cantidad} ORDER BY cod_producto, cantidad) AS content
    FROM ($return_headers) JOIN ($distinct_lines) USING (cod_documento)
    WHERE cod_cuenta IS NOT NULL AND fecha_documento IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    cod_documento,
    first(cod_documento) OVER (alike ORDER BY fecha_documento, cod_documento) AS original_documento,
    count(*) OVER alike AS group_size,
    return_lines
FROM contents
WINDOW alike AS (PARTITION BY cod_cuenta, CAST(fecha_documento AS DATE), content)
QUALIFY cod_documento <> original_documento
