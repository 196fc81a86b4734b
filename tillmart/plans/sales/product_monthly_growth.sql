WITH months AS (
    SELECT
        cod_produc,
        date_trunc('month', fecha) AS period,
        sum(CAST(CAST(cantidad AS VARCHAR) AS DECIMAL(38, 3))) AS units
    FROM venta01
    WHERE cod_produc IS NOT NULL AND fecha IS NOT NULL AND isfinite(cantidad)
    GROUP BY 1, 2
), calendar AS (
    SELECT cod_produc, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period
    FROM months
    GROUP BY cod_produc
), series AS (
    SELECT
        cod_produc,
        CAST(period AS DATE) AS month_start,
        coalesce(units, 0) AS quantity,
        lag(quantity, 1) OVER in_order AS last_month,
        lag(quantity, 12) OVER in_order AS last_year
    FROM calendar LEFT JOIN months USING (cod_produc, period)
    WINDOW in_order AS (PARTITION BY cod_produc ORDER BY period)
)
SELECT
    cod_produc,
    month_start,
    quantity,
    CASE WHEN last_month > 0 THEN CAST(quantity - last_month AS DOUBLE) / last_month END AS month_growth,
    CASE WHEN last_year > 0 THEN CAST(quantity - last_year AS DOUBLE) / last_year END AS year_growth
FROM series
