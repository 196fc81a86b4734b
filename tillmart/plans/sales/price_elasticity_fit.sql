WITH fits AS (
    SELECT
        cod_produc,
        count(*) AS sale_rows,
        regr_slope(ln(cantidad), ln(unit_price)) AS slope,
        regr_intercept(ln(cantidad), ln(unit_price)) AS height,
        regr_r2(ln(cantidad), ln(unit_price)) AS explained
    FROM ($unit_prices)
    GROUP BY cod_produc
    HAVING count(*) >= 10 AND count(DISTINCT cantidad) >= 2 AND max(unit_price) > 1.01 * min(unit_price)
)
SELECT
    cod_produc,
    sale_rows,
    if(abs(slope) < 1e-9, 0, slope) AS elasticity,
    if(abs(height) < 1e-9, 0, height) AS intercept,
    if(abs(explained) < 1e-9, 0, explained) AS r_squared
FROM fits
