-- DuckDB's levenshtein counts bytes, so it only narrows the search; the edits are tried on code points.
WITH clients AS (
    SELECT upper(trim(cliente_clave_alterna, ' ')) AS known, min(cliente_clave) AS lowest_clave
    FROM dim_cliente
    WHERE known <> ''
    GROUP BY known
), unmatched AS (
    SELECT cod_cuenta, business_key AS typed
    FROM cuenta JOIN ($identification_keys) USING (numero_identificacion)
    WHERE business_key <> '' AND business_key NOT IN (SELECT known FROM clients)
), cuts AS (
    SELECT *, unnest(generate_series(0, length(typed))) AS i
    FROM unmatched JOIN clients ON levenshtein(typed, known) <= 4
), near AS (
    SELECT DISTINCT cod_cuenta, known, lowest_clave
    FROM cuts
    WHERE left(typed, i) = left(known, i)
        AND (
            substr(typed, i + 2) = substr(known, i + 2)
            OR substr(typed, i + 1) = substr(known, i + 2)
            OR substr(typed, i + 2) = substr(known, i + 1)
        )
)
SELECT
    cod_cuenta,
    typed AS business_key,
    count(known) AS candidates,
    min(known) AS suggested_key,
    arg_min(lowest_clave, known) AS cliente_clave
FROM unmatched LEFT JOIN near USING (cod_cuenta)
GROUP BY cod_cuenta, typed
