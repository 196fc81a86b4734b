"""The declared schemas of the thirteen input tables. The first column of each is its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillmart.errors import SchemaError
from tillmart.operators.columns import require_columns

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
AMOUNT = DecimalType(18, 4)
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_HEADER_SCHEMA = columns(
    cod_documento=TEXT,
    cod_documento_tipo=TEXT,
    cod_almacen=TEXT,
    estado=INT,
    forma_pago=INT,
    cod_cuenta=TEXT,
    cod_responsable=TEXT,
    prefijo_numero=TEXT,
    fecha_documento=TIMESTAMP_NTZ,
    cod_documento_origen=TEXT,
    fecha_registro=TIMESTAMP_NTZ,
    observaciones=TEXT,
)

OPERATIONAL_SCHEMAS = {
    "vista_documento": _HEADER_SCHEMA,
    # A later full snapshot of the header table.
    "vista_documento_posterior": _HEADER_SCHEMA,
    "vista_documento_detalle": columns(
        cod_documento_detalle=TEXT,
        cod_documento=TEXT,
        cod_producto=TEXT,
        cantidad=AMOUNT,
        orden=INT,
        costo=AMOUNT,
        precio_lista_unidad=AMOUNT,
        descuento_unidad=AMOUNT,
        precio_bruto_unidad=AMOUNT,
        iva_unidad=AMOUNT,
        impuesto_unidad=AMOUNT,
        retencion_unidad=AMOUNT,
    ),
    "documento_detalle_impuesto": columns(cod_documento_detalle=TEXT, tarifa=AMOUNT),
    "cuenta": columns(
        cod_cuenta=TEXT,
        numero_identificacion=TEXT,
        nombre=TEXT,
        telefono=TEXT,
        correo=TEXT,
        fecha_modificacion=TIMESTAMP_NTZ,
    ),
    "contacto": columns(cod_contacto=TEXT, numero_identificacion=TEXT, nombre=TEXT),
}

WAREHOUSE_SCHEMAS = {
    "dim_empleado": columns(
        empleado_clave=LONG, empleado_clave_alterna=TEXT, empleado_nombre=TEXT
    ),
    "dim_cliente": columns(
        cliente_clave=LONG,
        cliente_clave_alterna=TEXT,
        cliente_nombre=TEXT,
        fecha_carga=TIMESTAMP_NTZ,
    ),
    "dim_producto": columns(
        producto_clave=LONG, producto_clave_alterna=TEXT, producto_nombre=TEXT
    ),
    "dim_fecha": columns(
        fecha_clave=LONG, anio=INT, mes=INT, dia_semana=INT, es_festivo=FLAG, fecha=DAY
    ),
    "fact_atencion_telefonica": columns(
        atencion_telefonica_clave=LONG,
        atencion_telefonica_fecha_clave=LONG,
        atencion_telefonica_estado=TEXT,
        inicio=TIMESTAMP_NTZ,
        telefono=TEXT,
        cliente_clave=LONG,
        empleado_clave=LONG,
        espera_seg=INT,
        duracion_seg=INT,
    ),
}

TILL_SCHEMAS = {
    "venta01": columns(
        cod_produc=TEXT,
        cantidad=DOUBLE,
        valorbase=DOUBLE,
        tiquete=LONG,
        renglon=INT,
        caja=TEXT,
        fecha=TIMESTAMP_NTZ,
        _nullflags=BinaryType(),
    ),
    "producto": columns(
        cod_produc=TEXT, descripcio=TEXT, esgratuito=FLAG, venta1=DOUBLE, grupo=TEXT
    ),
}

SCHEMAS = OPERATIONAL_SCHEMAS | WAREHOUSE_SCHEMAS | TILL_SCHEMAS


def get_schema(table: str, column_names: Sequence[str] = ()) -> StructType:
    """Return a table's declared schema, optionally limited to the given columns."""
    if table not in SCHEMAS:
        raise SchemaError(f"Unknown table {table}; the tables are {', '.join(SCHEMAS)}")
    schema = SCHEMAS[table]
    require_columns(schema.names, column_names, f"The declared schema of {table}")
    return (
        StructType([schema[name] for name in column_names]) if column_names else schema
    )
