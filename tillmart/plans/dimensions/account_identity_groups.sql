WITH RECURSIVE traits (cod_cuenta, kind, trait) AS (
    SELECT cod_cuenta, 'id', business_key FROM cuenta JOIN ($identification_keys) USING (numero_identificacion)
    UNION ALL
    SELECT cod_cuenta, 'phone', trim(telefono, ' ') FROM cuenta WHERE replace(trim(telefono, ' '), '0', '') <> ''
    UNION ALL
    SELECT cod_cuenta, 'mail', lower(trim(correo, ' ')) FROM cuenta
), links AS (
    SELECT DISTINCT one.cod_cuenta AS a, other.cod_cuenta AS b
    FROM traits one JOIN traits other USING (kind, trait)
    WHERE trait <> ''
), reached (origin, cod_cuenta) AS (
    SELECT cod_cuenta, cod_cuenta FROM cuenta
    UNION
    SELECT origin, b FROM reached JOIN links ON a = cod_cuenta WHERE b > origin
)
SELECT cod_cuenta, min(origin) AS group_cuenta, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY cod_cuenta
