-- The fact rows of every dated return, each with its document's timestamp.
SELECT
    empresa_clave AS devolucion_empresa_clave,
    numero_documento AS devolucion_numero_documento,
    estado AS devolucion_estado,
    tipo AS devolucion_tipo,
    cod_documento AS devolucion_clave_alterna,
    cantidad AS devolucion_cantidad,
    numero_linea AS devolucion_numero_linea,
    valor_costo AS devolucion_valor_costo_unidad,
    valor_lista_unidad AS devolucion_valor_lista_unidad,
    valor_descuento_unidad AS devolucion_valor_descuento_unidad,
    valor_bruto_unidad AS devolucion_valor_bruto_unidad,
    valor_iva_unidad AS devolucion_valor_iva_unidad,
    valor_neto_unidad AS devolucion_valor_neto_unidad,
    valor_costo_total AS devolucion_valor_costo_total,
    valor_bruto_total AS devolucion_valor_bruto_total,
    valor_neto_total AS devolucion_valor_neto_total,
    valor_lista_total AS devolucion_valor_lista_total,
    valor_descuento_total AS devolucion_valor_descuento_total,
    valor_iva_total AS devolucion_valor_iva_total,
    tipo_iva AS devolucion_tipo_iva,
    CAST(strftime(fecha_documento, '%Y%m%d') AS INTEGER) AS devolucion_fecha_clave,
    CAST(strftime(fecha_documento, '%H%M%S') AS INTEGER) AS devolucion_hora_clave,
    empleado_clave AS devolucion_empleado_clave,
    cliente_clave AS devolucion_cliente_clave,
    producto_clave AS devolucion_producto_clave,
    fecha_documento
FROM ($valued_return_lines)
LEFT JOIN ($identification_keys) ON numero_identificacion = identificacion_cuenta
LEFT JOIN dim_empleado ON upper(trim(empleado_clave_alterna, ' ')) = upper(trim(identificacion_empleado, ' '))
LEFT JOIN dim_cliente ON upper(trim(cliente_clave_alterna, ' ')) = business_key
JOIN dim_producto ON upper(trim(producto_clave_alterna, ' ')) = upper(trim(cod_producto, ' '))
