WITH days AS (
    SELECT cod_produc, CAST(fecha AS DATE) AS sale_day, quantile_disc(unit_price, 0.5) AS price, sum(cantidad) AS sold
    FROM ($unit_prices)
    WHERE fecha IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT *, lag(price) OVER (PARTITION BY cod_produc ORDER BY sale_day) AS previous FROM days
), numbered AS (
    SELECT
        *,
        count(*) FILTER (price > 1.01 * previous OR price < 0.99 * previous)
            OVER (PARTITION BY cod_produc ORDER BY sale_day) AS period
    FROM compared
), periods AS (
    SELECT
        cod_produc,
        min(sale_day) AS valid_from,
        arg_min(price, sale_day) AS unit_price,
        count(*) AS selling_days,
        sum(sold) AS quantity
    FROM numbered
    GROUP BY cod_produc, period
)
SELECT
    cod_produc,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    unit_price,
    unit_price / lag(unit_price) OVER in_order AS price_ratio,
    selling_days,
    quantity
FROM periods
WINDOW in_order AS (PARTITION BY cod_produc ORDER BY valid_from)
