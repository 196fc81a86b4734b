WITH totals AS (
    SELECT
        CAST(fecha AS DATE) AS sale_day,
        cod_produc,
        descripcio,
        coalesce(sum(TRY_CAST(CAST(cantidad AS VARCHAR) AS DECIMAL(38, 3))), 0) AS units
    FROM venta01 JOIN producto USING (cod_produc)
    WHERE fecha IS NOT NULL AND NOT esgratuito AND descripcio IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    sale_day,
    CAST(row_number() OVER (PARTITION BY sale_day ORDER BY units DESC, cod_produc, descripcio) AS INTEGER) AS place,
    cod_produc,
    descripcio,
    units AS cantidad
FROM totals
QUALIFY place <= 5
