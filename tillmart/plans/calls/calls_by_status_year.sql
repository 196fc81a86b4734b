SELECT
    atencion_telefonica_estado AS estado,
    anio,
    count(*) AS conteo,
    CAST(sum(count(*)) OVER (PARTITION BY anio) AS BIGINT) AS year_total,
    conteo / year_total AS share
FROM fact_atencion_telefonica JOIN dim_fecha ON fecha_clave = atencion_telefonica_fecha_clave
WHERE anio IS NOT NULL AND atencion_telefonica_estado IS NOT NULL
GROUP BY 1, 2
