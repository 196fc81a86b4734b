WITH came_back AS (
    SELECT
        cod_documento_origen AS invoice,
        cod_producto,
        coalesce(sum(cantidad), 0) AS returned,
        count(DISTINCT cod_documento) AS return_documents
    FROM ($return_headers) JOIN ($distinct_lines) USING (cod_documento)
    WHERE cod_producto IS NOT NULL AND cod_documento_origen IN (SELECT cod_documento FROM ($invoice_headers))
    GROUP BY 1, 2
), sold AS (
    SELECT cod_documento AS invoice, cod_producto, sum(cantidad) AS units FROM ($distinct_lines) GROUP BY 1, 2
)
SELECT invoice AS cod_documento, cod_producto, coalesce(units, 0) AS invoiced, returned, return_documents
FROM came_back LEFT JOIN sold USING (invoice, cod_producto)
WHERE returned > invoiced
