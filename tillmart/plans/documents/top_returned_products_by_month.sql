WITH totals AS (
    SELECT
        CAST(date_trunc('month', fecha_documento) AS DATE) AS month_start,
        cod_producto,
        count(*) AS return_lines,
        coalesce(sum(net), 0) AS net_total
    FROM ($return_headers) JOIN ($distinct_lines) USING (cod_documento)
    WHERE fecha_documento IS NOT NULL AND cod_producto IS NOT NULL
    GROUP BY 1, 2
), named AS (
    SELECT upper(trim(producto_clave_alterna, ' ')) AS cod_producto, producto_nombre
    FROM dim_producto
    QUALIFY row_number() OVER (PARTITION BY cod_producto ORDER BY producto_clave) = 1
)
SELECT
    month_start,
    CAST(row_number() OVER (PARTITION BY month_start ORDER BY net_total DESC, cod_producto) AS INTEGER) AS place,
    cod_producto,
    producto_nombre,
    return_lines,
    net_total
FROM totals LEFT JOIN named USING (cod_producto)
QUALIFY place <= 5
