-- The calls that the answer model scores, with the outcome that it estimates.
SELECT atencion_telefonica_clave, atencion_telefonica_estado = 'Contestada' AS answered
FROM fact_atencion_telefonica
WHERE inicio >= DATE '2024-01-01' AND atencion_telefonica_estado IN ('Contestada', 'No contestada')
