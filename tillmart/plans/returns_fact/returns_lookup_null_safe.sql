SELECT cod_documento_detalle, k.bare_number AS cliente_clave_alterna, empleado_clave, cliente_clave, producto_clave
FROM ($returns_extract)
LEFT JOIN ($identification_keys) k ON numero_identificacion = identificacion_cuenta
LEFT JOIN dim_empleado ON empleado_clave_alterna IS NOT DISTINCT FROM identificacion_empleado
LEFT JOIN dim_cliente c ON c.cliente_clave_alterna IS NOT DISTINCT FROM k.bare_number
JOIN dim_producto ON producto_clave_alterna IS NOT DISTINCT FROM cod_producto
