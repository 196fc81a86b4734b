WITH sales AS (
    SELECT
        cod_produc,
        valorbase AS amount,
        (SELECT count(*) FROM producto p WHERE p.cod_produc = v.cod_produc) AS matches,
        (SELECT count(descripcio) FROM producto p WHERE p.cod_produc = v.cod_produc AND NOT esgratuito) AS usable,
        EXISTS (FROM producto p WHERE p.cod_produc = v.cod_produc AND esgratuito) AS is_free
    FROM venta01 v
)
SELECT
    CASE
        WHEN cod_produc IS NULL THEN 'no_code'
        WHEN matches = 0 THEN 'unknown_product'
        WHEN usable = 1 THEN 'counted_once'
        WHEN usable > 1 THEN 'counted_repeatedly'
        WHEN is_free THEN 'free'
        ELSE 'incomplete_product'
    END AS outcome,
    count(*) AS sale_rows,
    count(DISTINCT cod_produc) AS codes,
    coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS valorbase
FROM sales
GROUP BY outcome
