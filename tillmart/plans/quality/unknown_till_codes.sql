WITH unknown AS (
    SELECT cod_produc, count(*) AS sale_rows, coalesce(sum(valorbase) FILTER (NOT isnan(valorbase)), 0) AS amount
    FROM venta01 ANTI JOIN producto USING (cod_produc)
    WHERE cod_produc IS NOT NULL
    GROUP BY cod_produc
)
SELECT
    u.cod_produc,
    sale_rows,
    amount AS valorbase,
    count(DISTINCT p.cod_produc) AS candidates,
    min(p.cod_produc) AS suggested_code
FROM unknown u LEFT JOIN producto p ON ltrim(trim(p.cod_produc, ' '), '0') = ltrim(trim(u.cod_produc, ' '), '0')
GROUP BY u.cod_produc, sale_rows, amount
