SELECT
    atencion_telefonica_clave,
    min(atencion_telefonica_clave) OVER (
        PARTITION BY
            atencion_telefonica_fecha_clave, atencion_telefonica_estado, inicio, telefono,
            cliente_clave, empleado_clave, espera_seg, duracion_seg
    ) AS original_clave,
    inicio,
    telefono,
    atencion_telefonica_estado
FROM fact_atencion_telefonica
WHERE inicio IS NOT NULL
QUALIFY atencion_telefonica_clave > original_clave
