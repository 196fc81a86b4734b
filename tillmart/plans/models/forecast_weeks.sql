-- The products and weeks that get a forecast, with what was then sold.
WITH sales AS (
    SELECT cod_produc, CAST(date_trunc('week', fecha) AS DATE) AS week_start, cantidad
    FROM venta01
    WHERE cod_produc IS NOT NULL AND isfinite(cantidad) AND cantidad > 0
), weeks AS (
    SELECT cod_produc, DATE '2024-09-02' + unnest([0, 7, 14, 21]) AS week_start
    FROM (SELECT DISTINCT cod_produc FROM sales WHERE week_start < DATE '2024-09-02')
)
SELECT cod_produc, week_start, coalesce(sum(cantidad), 0) AS actual
FROM weeks LEFT JOIN sales USING (cod_produc, week_start)
GROUP BY cod_produc, week_start
