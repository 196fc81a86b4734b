WITH declared AS (
    SELECT 'vista_documento' AS table_name, column_name, column_type FROM (DESCRIBE vista_documento)
    UNION ALL
    SELECT 'vista_documento_detalle', column_name, column_type FROM (DESCRIBE vista_documento_detalle)
), cells AS (
    SELECT 'vista_documento' AS table_name, column_name, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vista_documento)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vista_documento_detalle', column_name, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vista_documento_detalle)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    d.table_name,
    d.column_name,
    count(c.table_name) AS row_count,
    count(c.table_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN column_type = 'VARCHAR' THEN CAST(max(length(cell)) AS INTEGER) END AS max_length
FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name, column_type
