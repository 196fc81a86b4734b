WITH links (link_name) AS (
    VALUES ('line_document'), ('tax_line'), ('document_account'), ('document_contact'), ('call_date'), ('sale_product')
), children (link, target, found) AS (
    SELECT 'line_document', cod_documento, cod_documento IN (SELECT cod_documento FROM vista_documento)
    FROM vista_documento_detalle
    UNION ALL
    SELECT
        'tax_line',
        cod_documento_detalle,
        cod_documento_detalle IN (SELECT cod_documento_detalle FROM vista_documento_detalle)
    FROM documento_detalle_impuesto
    UNION ALL
    SELECT 'document_account', cod_cuenta, cod_cuenta IN (SELECT cod_cuenta FROM cuenta) FROM vista_documento
    UNION ALL
    SELECT 'document_contact', cod_responsable, cod_responsable IN (SELECT cod_contacto FROM contacto)
    FROM vista_documento
    UNION ALL
    SELECT
        'call_date',
        CAST(atencion_telefonica_fecha_clave AS VARCHAR),
        atencion_telefonica_fecha_clave IN (SELECT fecha_clave FROM dim_fecha)
    FROM fact_atencion_telefonica
    UNION ALL
    SELECT 'sale_product', cod_produc, cod_produc IN (SELECT cod_produc FROM producto) FROM venta01
)
SELECT
    link_name,
    count(link) AS child_rows,
    count(link) - count(target) AS null_rows,
    count(target) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT target) FILTER (found IS NOT TRUE) AS orphan_values
FROM links LEFT JOIN children ON link = link_name
GROUP BY link_name
