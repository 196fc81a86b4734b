WITH compared AS (
    SELECT
        cod_documento,
        CASE WHEN e.cod_documento IS NULL THEN 'inserted' WHEN l.cod_documento IS NULL THEN 'deleted' ELSE 'updated' END
            AS change_kind,
        [
            if(e.cod_almacen IS DISTINCT FROM l.cod_almacen, 'cod_almacen', NULL),
            if(e.cod_cuenta IS DISTINCT FROM l.cod_cuenta, 'cod_cuenta', NULL),
            if(e.cod_documento_origen IS DISTINCT FROM l.cod_documento_origen, 'cod_documento_origen', NULL),
            if(e.cod_documento_tipo IS DISTINCT FROM l.cod_documento_tipo, 'cod_documento_tipo', NULL),
            if(e.cod_responsable IS DISTINCT FROM l.cod_responsable, 'cod_responsable', NULL),
            if(e.estado IS DISTINCT FROM l.estado, 'estado', NULL),
            if(e.fecha_documento IS DISTINCT FROM l.fecha_documento, 'fecha_documento', NULL),
            if(e.fecha_registro IS DISTINCT FROM l.fecha_registro, 'fecha_registro', NULL),
            if(e.forma_pago IS DISTINCT FROM l.forma_pago, 'forma_pago', NULL),
            if(e.observaciones IS DISTINCT FROM l.observaciones, 'observaciones', NULL),
            if(e.prefijo_numero IS DISTINCT FROM l.prefijo_numero, 'prefijo_numero', NULL)
        ] AS differing,
        e.estado AS old_estado,
        l.estado AS new_estado
    FROM vista_documento e FULL JOIN vista_documento_posterior l USING (cod_documento)
)
SELECT
    cod_documento,
    change_kind,
    [one FOR one IN differing IF one IS NOT NULL AND change_kind = 'updated'] AS changed_columns,
    old_estado,
    new_estado
FROM compared
WHERE list_count(differing) > 0
