-- The document number is the only text column of the fact that can be null.
SELECT * REPLACE (coalesce(devolucion_numero_documento, ' ') AS devolucion_numero_documento)
FROM ($returns_fact_load)
