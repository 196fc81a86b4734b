SELECT
    cod_documento,
    fecha_documento,
    first(c.cliente_clave ORDER BY fecha_carga DESC, c.cliente_clave DESC)
        FILTER (fecha_carga <= fecha_documento) AS cliente_clave,
    count(c.cliente_clave) AS candidates
FROM ($return_headers)
LEFT JOIN cuenta USING (cod_cuenta)
LEFT JOIN ($identification_keys) USING (numero_identificacion)
LEFT JOIN dim_cliente c ON upper(trim(cliente_clave_alterna, ' ')) = business_key
GROUP BY cod_documento, fecha_documento
