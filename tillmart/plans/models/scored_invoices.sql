-- The invoices that the risk model scores, with the outcome that it estimates.
SELECT
    cod_documento,
    EXISTS (
        FROM ($return_headers) r
        WHERE r.cod_documento_origen = i.cod_documento
            AND r.fecha_documento BETWEEN i.fecha_documento AND i.fecha_documento + INTERVAL 30 DAY
    ) AS returned
FROM ($invoice_headers) i
WHERE fecha_documento >= DATE '2024-06-01' AND fecha_documento < DATE '2024-09-01'
