SELECT cod_produc, tiquete, renglon, fecha, unit_price, median(unit_price) OVER product AS median_price
FROM ($unit_prices)
WINDOW product AS (PARTITION BY cod_produc)
QUALIFY count(*) OVER product >= 5 AND (unit_price > 3 * median_price OR unit_price < median_price / 3)
