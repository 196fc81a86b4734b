WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT tiquete) OVER () AS total
    FROM ($basket_items)
    QUALIFY count(*) OVER (PARTITION BY cod_produc) >= greatest(5, total / 1000)
), pairs AS (
    SELECT a.cod_produc AS one, b.cod_produc AS other
    FROM items a JOIN items b ON a.tiquete = b.tiquete AND a.cod_produc < b.cod_produc
    GROUP BY one, other, a.total
    HAVING count(*) >= greatest(5, a.total / 1000)
), subsets (tiquete, total, products) AS (
    SELECT tiquete, total, [cod_produc] FROM items
    UNION ALL
    SELECT s.tiquete, s.total, list_append(products, other)
    FROM subsets s JOIN pairs ON one = products[-1] JOIN items i ON i.tiquete = s.tiquete AND i.cod_produc = other
    WHERE len(products) < 4
)
SELECT products, CAST(len(products) AS INTEGER) AS set_size, count(*) AS baskets, count(*) / total AS support
FROM subsets
WHERE len(products) > 1
GROUP BY products, total
HAVING count(*) >= greatest(5, total / 1000)
