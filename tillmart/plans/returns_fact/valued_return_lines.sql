-- Every dated return line with its labels and values, once per tax row.
SELECT
    if(upper(trim(h.cod_almacen, ' ')) = 'A1BAC3E0-93D7-4B21-85CE-7F20A6D4B100', 1, 2) AS empresa_clave,
    (SELECT numero_identificacion FROM cuenta WHERE cod_cuenta = h.cod_cuenta) AS identificacion_cuenta,
    (SELECT numero_identificacion FROM contacto WHERE cod_contacto = h.cod_responsable) AS identificacion_empleado,
    h.prefijo_numero AS numero_documento,
    h.fecha_documento,
    CASE h.estado
        WHEN 1 THEN 'Borrador' WHEN 2 THEN 'En Espera' WHEN 3 THEN 'Finalizado'
        WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Anulado' ELSE 'No procesado'
    END AS estado,
    CASE h.forma_pago WHEN 1 THEN 'Contado' WHEN 2 THEN 'Credito' ELSE 'Sin forma pago' END AS tipo,
    cod_documento_detalle,
    cod_documento,
    cod_producto,
    cantidad,
    orden AS numero_linea,
    costo AS valor_costo,
    precio_lista_unidad AS valor_lista_unidad,
    descuento_unidad AS valor_descuento_unidad,
    precio_bruto_unidad AS valor_bruto_unidad,
    iva_unidad AS valor_iva_unidad,
    impuesto_unidad AS valor_impuesto_unidad,
    retencion_unidad AS valor_retencion_unidad,
    CAST(CAST(precio_bruto_unidad AS DECIMAL(19, 4)) + iva_unidad AS DECIMAL(19, 4)) AS valor_neto_unidad,
    units * costo AS valor_costo_total,
    units * precio_bruto_unidad AS valor_bruto_total,
    units * valor_neto_unidad AS valor_neto_total,
    units * precio_lista_unidad AS valor_lista_total,
    units * descuento_unidad AS valor_descuento_total,
    units * iva_unidad AS valor_iva_total,
    CASE sign(tarifa) WHEN 0 THEN 'Excento' WHEN 1 THEN 'Gravado' ELSE 'Excluido' END AS tipo_iva
FROM ($return_headers) h
JOIN (SELECT *, CAST(cantidad AS DECIMAL(38, 4)) AS units FROM vista_documento_detalle) USING (cod_documento)
LEFT JOIN documento_detalle_impuesto USING (cod_documento_detalle)
WHERE h.fecha_documento IS NOT NULL
