WITH returned AS (
    SELECT
        devolucion_cliente_clave AS cliente_clave,
        devolucion_fecha_clave // 10000 AS anio,
        devolucion_fecha_clave // 100 % 100 AS mes,
        count(DISTINCT devolucion_clave_alterna) AS documents,
        sum(devolucion_valor_neto_total) AS net
    FROM ($returns_fact_history)
    GROUP BY 1, 2, 3
), called AS (
    SELECT
        cliente_clave,
        anio,
        mes,
        count(*) AS rang,
        count(*) FILTER (atencion_telefonica_estado = 'Contestada') AS spoke
    FROM fact_atencion_telefonica JOIN dim_fecha ON fecha_clave = atencion_telefonica_fecha_clave
    GROUP BY 1, 2, 3
)
SELECT
    cliente_clave,
    anio,
    mes,
    coalesce(documents, 0) AS return_documents,
    coalesce(net, 0) AS return_net,
    coalesce(rang, 0) AS calls,
    coalesce(spoke, 0) AS answered
FROM returned FULL JOIN called USING (cliente_clave, anio, mes)
WHERE cliente_clave IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
