WITH lines AS (
    SELECT DISTINCT
        cod_documento_detalle, cod_documento, cod_producto, identificacion_empleado, identificacion_cuenta,
        business_key, valor_neto_total,
        NOT EXISTS (
            FROM dim_producto WHERE upper(trim(producto_clave_alterna, ' ')) = upper(trim(cod_producto, ' '))
        ) AS dropped
    FROM ($returns_extract) LEFT JOIN ($identification_keys) ON numero_identificacion = identificacion_cuenta
), findings AS (
    SELECT *, 'unknown_product' AS reason, cod_producto AS raw_value FROM lines WHERE dropped
    UNION ALL
    SELECT *, 'unknown_employee', identificacion_empleado FROM lines
    ANTI JOIN dim_empleado ON upper(trim(empleado_clave_alterna, ' ')) = upper(trim(identificacion_empleado, ' '))
    UNION ALL
    SELECT *, 'no_account_id', NULL FROM lines WHERE identificacion_cuenta IS NULL
    UNION ALL
    SELECT *, 'unknown_client', identificacion_cuenta FROM lines
    ANTI JOIN dim_cliente ON upper(trim(cliente_clave_alterna, ' ')) = business_key
    WHERE identificacion_cuenta IS NOT NULL
    UNION ALL
    SELECT *, 'missing_amount', NULL FROM lines WHERE valor_neto_total IS NULL
)
SELECT cod_documento_detalle, reason, cod_documento, raw_value, dropped FROM findings
