SELECT
    CAST(row_number() OVER (ORDER BY round(valorbase, 8) DESC NULLS LAST, cod_produc, descripcio) AS INTEGER) AS place,
    cod_produc,
    descripcio,
    valorbase
FROM ($product_sales_summary)
QUALIFY place <= 5
