WITH delays AS (
    SELECT
        CAST(date_trunc('month', i.fecha_documento) AS DATE) AS cohort_month,
        date_diff('month', date_trunc('month', i.fecha_documento), date_trunc('month', min(r.fecha_documento))) AS delay
    FROM ($invoice_headers) i
    LEFT JOIN ($return_headers) r ON r.cod_documento_origen = i.cod_documento AND r.fecha_documento >= i.fecha_documento
    WHERE i.fecha_documento IS NOT NULL
    GROUP BY i.cod_documento, i.fecha_documento
)
SELECT
    cohort_month,
    CAST(months AS INTEGER) AS months_after,
    count(*) AS invoices,
    count(*) FILTER (delay <= months) AS returned_invoices,
    returned_invoices / invoices AS returned_share
FROM (SELECT *, unnest(range(7)) AS months FROM delays)
GROUP BY cohort_month, months
