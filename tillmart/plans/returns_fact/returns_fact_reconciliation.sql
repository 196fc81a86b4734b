WITH lines AS (
    SELECT
        CAST(strftime(fecha_documento, '%Y%m%d') AS INTEGER) AS fecha_clave,
        cod_documento_detalle,
        valor_neto_total AS net,
        count(producto_clave) AS n
    FROM ($returns_extract)
    LEFT JOIN ($identification_keys) ON numero_identificacion = identificacion_cuenta
    LEFT JOIN dim_empleado ON upper(trim(empleado_clave_alterna, ' ')) = upper(trim(identificacion_empleado, ' '))
    LEFT JOIN dim_cliente ON upper(trim(cliente_clave_alterna, ' ')) = business_key
    LEFT JOIN dim_producto ON upper(trim(producto_clave_alterna, ' ')) = upper(trim(cod_producto, ' '))
    GROUP BY ALL
), fact AS (
    SELECT devolucion_fecha_clave AS fecha_clave, count(*) AS day_rows, sum(devolucion_valor_neto_total) AS day_net
    FROM ($returns_fact_load)
    GROUP BY ALL
)
SELECT
    fecha_clave,
    count(*) AS source_lines,
    coalesce(sum(net), 0) AS source_net,
    coalesce(any_value(day_rows), 0) AS fact_rows,
    coalesce(any_value(day_net), 0) AS fact_net,
    coalesce(sum(net) FILTER (n = 0), 0) AS dropped_net,
    coalesce(sum(net * (n - 1)) FILTER (n > 1), 0) AS multiplied_net
FROM lines LEFT JOIN fact USING (fecha_clave)
GROUP BY fecha_clave
