WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY cod_produc) AS baskets FROM ($basket_items)
)
SELECT
    a.cod_produc,
    CAST(row_number() OVER (PARTITION BY a.cod_produc ORDER BY count(*) DESC, b.cod_produc) AS INTEGER) AS place,
    b.cod_produc AS partner,
    count(*) AS together,
    together / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT tiquete) FROM items)) AS lift
FROM items a JOIN items b ON a.tiquete = b.tiquete AND a.cod_produc <> b.cod_produc
GROUP BY a.cod_produc, b.cod_produc, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY place <= 5
