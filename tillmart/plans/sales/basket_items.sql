SELECT DISTINCT tiquete, cod_produc
FROM venta01
WHERE tiquete IS NOT NULL AND cod_produc IS NOT NULL AND cantidad > 0 AND NOT isnan(cantidad)
