WITH documents AS (
    SELECT *, true AS is_return FROM ($return_headers)
    UNION ALL
    SELECT *, false FROM ($invoice_headers)
)
SELECT
    cod_producto,
    coalesce(sum(cantidad) FILTER (NOT is_return), 0) AS invoiced,
    coalesce(sum(cantidad) FILTER (is_return), 0) AS returned,
    CASE WHEN invoiced > 0 THEN CAST(returned AS DOUBLE) / CAST(invoiced AS DOUBLE) END AS return_rate,
    count(DISTINCT cod_cuenta) FILTER (is_return) AS returning_accounts
FROM documents JOIN ($distinct_lines) USING (cod_documento)
WHERE cod_producto IS NOT NULL
GROUP BY cod_producto
