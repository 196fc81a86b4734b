-- One row per return, with the number and the net value of its lines.
SELECT cod_documento, fecha_documento, count(cod_documento_detalle) AS return_lines, coalesce(sum(net), 0) AS net_total
FROM ($return_headers) LEFT JOIN ($distinct_lines) USING (cod_documento)
GROUP BY cod_documento, fecha_documento
