-- The client dimension after an upsert, but for the new surrogate keys, whose values are free.
WITH latest AS ($latest_accounts)
SELECT
    cliente_clave AS previous_clave,
    cliente_clave_alterna,
    coalesce(nombre, c.cliente_nombre) AS cliente_nombre,
    if(coalesce(nombre, c.cliente_nombre) IS DISTINCT FROM c.cliente_nombre, 'updated', 'unchanged') AS merge_action
FROM dim_cliente c LEFT JOIN latest ON business_key = upper(trim(cliente_clave_alterna, ' '))
UNION ALL
SELECT NULL, business_key, nombre, 'inserted'
FROM latest ANTI JOIN dim_cliente ON business_key = upper(trim(cliente_clave_alterna, ' '))
