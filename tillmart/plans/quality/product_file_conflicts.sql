SELECT
    cod_produc,
    count(*) AS records,
    if(count(DISTINCT [descripcio]) > 1, ['descripcio'], [])
        || if(count(DISTINCT [esgratuito]) > 1, ['esgratuito'], [])
        || if(count(DISTINCT [venta1]) > 1, ['venta1'], [])
        || if(count(DISTINCT [grupo]) > 1, ['grupo'], []) AS differing_columns
FROM producto
WHERE cod_produc IS NOT NULL
GROUP BY cod_produc
HAVING count(*) > 1
