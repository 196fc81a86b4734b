WITH documents AS (
    SELECT *, true AS is_return FROM ($return_headers)
    UNION ALL
    SELECT *, false FROM ($invoice_headers)
)
SELECT
    cod_cuenta,
    count(*) FILTER (NOT is_return) AS invoices,
    count(*) FILTER (is_return) AS return_documents,
    DATE '2024-08-31' - CAST(max(fecha_documento) FILTER (NOT is_return) AS DATE) AS recency_days
FROM documents
WHERE cod_cuenta IS NOT NULL AND fecha_documento < DATE '2024-09-01'
GROUP BY cod_cuenta
HAVING invoices > 0
