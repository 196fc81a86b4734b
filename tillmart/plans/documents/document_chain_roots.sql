-- Walks down from the roots; whatever is never reached lies on a cycle or leads into one.
WITH RECURSIVE reached (cod_documento, root_documento, depth, outcome) AS (
    SELECT cod_documento, cod_documento, 0, if(cod_documento_origen IS NULL, 'complete', 'dangling')
    FROM vista_documento d
    WHERE NOT EXISTS (FROM vista_documento parent WHERE parent.cod_documento = d.cod_documento_origen)
    UNION ALL
    SELECT d.cod_documento, root_documento, depth + 1, outcome
    FROM reached JOIN vista_documento d ON d.cod_documento_origen = reached.cod_documento
)
SELECT cod_documento, root_documento, depth, coalesce(outcome, 'cycle') AS outcome
FROM vista_documento LEFT JOIN reached USING (cod_documento)
