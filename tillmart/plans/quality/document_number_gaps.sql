WITH used AS (
    SELECT
        split_part(prefijo_numero, '-', 1) AS series,
        TRY_CAST(split_part(prefijo_numero, '-', 2) AS BIGINT) AS n,
        count(*) AS uses
    FROM vista_documento
    WHERE regexp_full_match(prefijo_numero, '[^-]+-[0-9]{1,18}')
    GROUP BY 1, 2
)
SELECT series, n AS first_number, n AS last_number, 'repeat' AS finding, uses AS documents FROM used WHERE uses > 1
UNION ALL
SELECT series, n + 1, lead(n) OVER (PARTITION BY series ORDER BY n) - 1 AS last_unused, 'gap', 0
FROM used
QUALIFY last_unused > n
