WITH loads AS (
    SELECT *, upper(trim(cliente_clave_alterna, ' ')) AS business_key
    FROM dim_cliente
    WHERE business_key <> '' AND fecha_carga IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_key, fecha_carga ORDER BY cliente_clave DESC) = 1
), openings AS (
    SELECT *
    FROM loads
    WINDOW in_order AS (PARTITION BY business_key ORDER BY fecha_carga)
    QUALIFY row_number() OVER in_order = 1 OR lag(cliente_nombre) OVER in_order IS DISTINCT FROM cliente_nombre
)
SELECT
    business_key,
    CAST(row_number() OVER in_order AS INTEGER) AS version_no,
    cliente_clave,
    cliente_nombre,
    fecha_carga AS valid_from,
    lead(fecha_carga) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY business_key ORDER BY fecha_carga)
