WITH ranked AS (
    SELECT
        grupo,
        venta1,
        cantidad,
        (rank() OVER by_price + count(*) OVER by_price) / 2 AS price_rank,
        (rank() OVER by_units + count(*) OVER by_units) / 2 AS units_rank
    FROM venta01 JOIN producto USING (cod_produc)
    WHERE isfinite(venta1) AND isfinite(cantidad)
    WINDOW by_price AS (PARTITION BY grupo ORDER BY venta1), by_units AS (PARTITION BY grupo ORDER BY cantidad)
), groups AS (
    SELECT
        grupo,
        count(*) AS pairs,
        min(venta1) < max(venta1) AND min(cantidad) < max(cantidad) AS varies,
        corr(venta1, cantidad) AS of_values,
        corr(price_rank, units_rank) AS of_ranks
    FROM ranked
    GROUP BY grupo
)
SELECT
    grupo,
    pairs,
    CASE WHEN varies THEN if(abs(of_values) < 1e-9, 0, of_values) END AS pearson,
    CASE WHEN varies THEN if(abs(of_ranks) < 1e-9, 0, of_ranks) END AS spearman
FROM groups
