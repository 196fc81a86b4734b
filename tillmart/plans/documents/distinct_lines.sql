-- Each document line once, with its product code as it is compared and its net value.
SELECT DISTINCT
    * REPLACE (upper(trim(cod_producto, ' ')) AS cod_producto, CAST(cantidad AS DECIMAL(38, 4)) AS cantidad),
    CAST(cantidad AS DECIMAL(38, 4)) * (CAST(precio_bruto_unidad AS DECIMAL(19, 4)) + iva_unidad) AS net
FROM vista_documento_detalle
