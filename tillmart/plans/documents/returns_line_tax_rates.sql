SELECT
    l.cod_documento_detalle,
    cod_documento,
    count(t.cod_documento_detalle) AS tax_rows,
    coalesce(list_sort(list(DISTINCT tarifa) FILTER (tarifa IS NOT NULL)), []) AS tarifas,
    CASE WHEN max(tarifa) > 0 THEN 'Gravado' WHEN max(tarifa) = 0 THEN 'Excento' ELSE 'Excluido' END AS tipo_iva,
    net
FROM ($return_headers)
JOIN ($distinct_lines) l USING (cod_documento)
LEFT JOIN documento_detalle_impuesto t ON t.cod_documento_detalle = l.cod_documento_detalle
GROUP BY l.cod_documento_detalle, cod_documento, net
