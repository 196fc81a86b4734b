-- The inferred product members, but for their surrogate keys, whose values are free.
SELECT cod_producto AS producto_clave_alterna, count(*) AS return_lines, min(fecha_documento) AS first_returned
FROM ($return_headers)
JOIN ($distinct_lines) USING (cod_documento)
ANTI JOIN dim_producto p ON upper(trim(p.producto_clave_alterna, ' ')) = cod_producto
WHERE cod_producto <> ''
GROUP BY cod_producto
