WITH days AS (
    SELECT
        cod_cuenta,
        CAST(t.fecha_documento AS DATE) AS return_day,
        CAST(CAST(t.fecha_documento AS DATE) - INTERVAL 6 MONTH AS DATE) AS window_start,
        count(*) AS documents,
        sum(net_total) AS day_net
    FROM vista_documento JOIN ($return_totals) t USING (cod_documento)
    WHERE cod_cuenta IS NOT NULL AND t.fecha_documento IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    d.cod_cuenta,
    d.return_day,
    d.window_start,
    d.day_net,
    CAST(sum(earlier.documents) AS BIGINT) AS trailing_documents,
    sum(earlier.day_net) AS trailing_net
FROM days d
JOIN days earlier ON earlier.cod_cuenta = d.cod_cuenta AND earlier.return_day BETWEEN d.window_start AND d.return_day
GROUP BY 1, 2, 3, 4
