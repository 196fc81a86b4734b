SELECT business_key, cod_cuenta, nombre, fecha_modificacion, count(*) OVER (PARTITION BY business_key) AS accounts
FROM cuenta JOIN ($identification_keys) USING (numero_identificacion)
WHERE business_key <> ''
QUALIFY row_number() OVER (PARTITION BY business_key ORDER BY fecha_modificacion DESC NULLS LAST, cod_cuenta) = 1
