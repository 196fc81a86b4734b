SELECT
    CAST(date_trunc('month', fecha_documento) AS DATE) AS month_start,
    CAST(greatest(CAST(fecha_registro AS DATE) - CAST(fecha_documento AS DATE), 0) AS INTEGER) AS days_late,
    count(*) AS documents,
    sum(documents) OVER (PARTITION BY month_start ORDER BY days_late)
        / sum(documents) OVER (PARTITION BY month_start) AS stored_share
FROM ($return_headers)
WHERE fecha_documento IS NOT NULL
GROUP BY month_start, days_late
