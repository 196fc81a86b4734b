WITH lines AS (
    SELECT * FROM vista_documento_detalle WHERE cod_documento IN (SELECT cod_documento FROM ($returns_extract))
), taxed AS (
    SELECT * FROM ($returns_extract) LEFT JOIN ($identification_keys) ON numero_identificacion = identificacion_cuenta
), staffed AS (
    SELECT * FROM taxed
    LEFT JOIN dim_empleado ON upper(trim(empleado_clave_alterna, ' ')) = upper(trim(identificacion_empleado, ' '))
), with_client AS (
    SELECT * FROM staffed LEFT JOIN dim_cliente ON upper(trim(cliente_clave_alterna, ' ')) = business_key
), with_product AS (
    SELECT * FROM with_client
    LEFT JOIN dim_producto ON upper(trim(producto_clave_alterna, ' ')) = upper(trim(cod_producto, ' '))
), stages (stage_no, stage, rows_out, unmatched) AS (
    SELECT 1, 'lines', count(*), 0 FROM lines
    UNION ALL
    SELECT 2, 'tax', (SELECT count(*) FROM taxed), count(*)
    FROM lines ANTI JOIN documento_detalle_impuesto USING (cod_documento_detalle)
    UNION ALL
    SELECT 3, 'employee', count(*), count(*) - count(empleado_clave) FROM staffed
    UNION ALL
    SELECT 4, 'client', count(*), count(*) - count(cliente_clave) FROM with_client
    UNION ALL
    SELECT 5, 'product', count(producto_clave), count(*) - count(producto_clave) FROM with_product
)
SELECT *, coalesce(rows_out + if(stage = 'product', unmatched, 0) - lag(rows_out) OVER (ORDER BY stage_no), 0) AS added
FROM stages
