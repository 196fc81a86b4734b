WITH members (dimension_name, clave, spelling) AS (
    SELECT 'dim_empleado', empleado_clave, empleado_clave_alterna FROM dim_empleado
    UNION ALL
    SELECT 'dim_cliente', cliente_clave, cliente_clave_alterna FROM dim_cliente
    UNION ALL
    SELECT 'dim_producto', producto_clave, producto_clave_alterna FROM dim_producto
)
SELECT
    dimension_name,
    upper(trim(spelling, ' ')) AS business_key,
    count(*) AS row_count,
    count(DISTINCT spelling) AS spellings,
    min(clave) AS lowest_clave,
    max(clave) AS highest_clave
FROM members
WHERE spelling IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
