SELECT *
FROM ($valued_return_lines)
WHERE fecha_documento BETWEEN DATE '2024-08-31' - INTERVAL 6 MONTH AND DATE '2024-08-31' + TIME '23:59:59'
