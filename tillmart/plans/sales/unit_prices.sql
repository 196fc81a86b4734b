SELECT *, valorbase / cantidad AS unit_price
FROM venta01
WHERE cod_produc IS NOT NULL AND isfinite(cantidad) AND isfinite(valorbase) AND cantidad > 0 AND valorbase > 0
