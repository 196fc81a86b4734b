SELECT DISTINCT tiquete, renglon, caja, fecha, cod_produc, cantidad, valorbase
FROM ($sales_nan_to_null)
WHERE tiquete IS NOT NULL AND renglon IS NOT NULL
