SELECT
    CAST(row_number() OVER (ORDER BY units DESC, cod_produc, descripcio) AS INTEGER) AS place,
    cod_produc,
    descripcio,
    units AS cantidad,
    label,
    replace(CAST(units AS VARCHAR), 'inf', 'Infinity') AS caption
FROM (SELECT *, round(cantidad, 6) AS units FROM ($product_sales_summary))
QUALIFY place <= 5
