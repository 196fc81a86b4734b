WITH staff AS (
    SELECT
        cod_responsable,
        nombre,
        count(*) AS documents,
        count(*) FILTER (estado = 5) / count(*) AS voided_share,
        sum(t.net_total) AS net_total,
        median(CAST(t.net_total AS DOUBLE)) AS median_net
    FROM vista_documento
    JOIN ($return_totals) t USING (cod_documento)
    LEFT JOIN contacto ON cod_contacto = cod_responsable
    GROUP BY cod_responsable, nombre
)
SELECT *, CAST(rank() OVER (ORDER BY net_total DESC) AS INTEGER) AS net_rank FROM staff
