WITH calls AS (
    SELECT *, inicio >= lag(inicio) OVER (PARTITION BY telefono ORDER BY inicio) + INTERVAL 30 MINUTE AS opens
    FROM fact_atencion_telefonica
    WHERE telefono IS NOT NULL AND inicio IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY telefono ORDER BY inicio) AS episode FROM calls
)
SELECT
    telefono,
    min(inicio) AS first_call_at,
    max(inicio) AS last_call_at,
    count(*) AS attempts,
    count(*) FILTER (atencion_telefonica_estado = 'Contestada') > 0 AS answered
FROM numbered
GROUP BY telefono, episode
