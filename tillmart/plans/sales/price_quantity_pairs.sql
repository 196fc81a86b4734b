SELECT venta1, cantidad, count(*) AS pairs
FROM venta01 JOIN producto USING (cod_produc)
WHERE NOT isnan(venta1) AND NOT isnan(cantidad)
GROUP BY venta1, cantidad
