SELECT
    cod_produc,
    descripcio,
    cod_produc || ' - ' || descripcio AS label,
    count(*) AS sale_rows,
    coalesce(sum(v.cantidad) FILTER (NOT isnan(v.cantidad)), 0) AS cantidad,
    avg(v.valorbase) FILTER (NOT isnan(v.valorbase)) AS valorbase
FROM venta01 v JOIN producto USING (cod_produc)
WHERE NOT esgratuito AND descripcio IS NOT NULL
GROUP BY cod_produc, descripcio
