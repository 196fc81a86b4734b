WITH lines AS (
    SELECT DISTINCT * FROM vista_documento_detalle
), rules AS (
    SELECT
        cod_documento_detalle,
        'gross' AS rule_name,
        precio_bruto_unidad AS found,
        CAST(precio_lista_unidad AS DECIMAL(38, 8)) - descuento_unidad AS expected
    FROM lines
    UNION ALL
    SELECT
        cod_documento_detalle,
        'iva',
        iva_unidad,
        CAST(precio_bruto_unidad AS DECIMAL(38, 4)) * coalesce(tarifa, 0) AS vat
    FROM lines LEFT JOIN (FROM documento_detalle_impuesto WHERE tarifa >= 0) USING (cod_documento_detalle)
    QUALIFY row_number() OVER (PARTITION BY cod_documento_detalle ORDER BY abs(vat - iva_unidad), tarifa) = 1
)
SELECT * FROM rules WHERE abs(expected - found) > 0.01
