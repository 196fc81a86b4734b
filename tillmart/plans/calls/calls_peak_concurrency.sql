-- A peak begins when a call starts or a day does, so the calls are counted at each such moment.
WITH calls AS (
    SELECT inicio, inicio + to_seconds(CAST(greatest(espera_seg, 0) AS BIGINT) + greatest(duracion_seg, 0)) AS fin
    FROM fact_atencion_telefonica
    WHERE fin > inicio
), call_days AS (
    SELECT *, unnest(range(date_trunc('day', inicio), fin, INTERVAL 1 DAY)) AS day_start FROM calls
), moments AS (
    SELECT DISTINCT day_start, greatest(inicio, day_start) AS moment FROM call_days
)
SELECT CAST(day_start AS DATE) AS call_day, count(*) AS peak_calls, moment AS peak_at
FROM moments JOIN call_days USING (day_start)
WHERE inicio <= moment AND moment < fin
GROUP BY day_start, moment
QUALIFY row_number() OVER (PARTITION BY day_start ORDER BY count(*) DESC, moment) = 1
