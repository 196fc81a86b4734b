SELECT * EXCLUDE (_nullflags) REPLACE (
    if(isnan(cantidad), NULL, cantidad) AS cantidad,
    if(isnan(valorbase), NULL, valorbase) AS valorbase
)
FROM venta01
