-- A double is rounded as it is written, hence the casts through text.
WITH products AS (
    SELECT cod_produc, sum(CAST(CAST(valorbase AS VARCHAR) AS DECIMAL(38, 2))) AS revenue
    FROM venta01
    WHERE cod_produc IS NOT NULL AND isfinite(valorbase)
    GROUP BY cod_produc
    HAVING revenue > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS place,
        sum(revenue) OVER best_first AS so_far,
        so_far - revenue AS ahead,
        sum(revenue) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, cod_produc)
)
SELECT
    cod_produc,
    place,
    revenue,
    CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
    CASE WHEN ahead < 0.8 * total THEN 'A' WHEN ahead < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
