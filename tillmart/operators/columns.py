"""Column-level DataFrame helpers. Unlike the Spark built-ins, they raise an error on missing columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillmart.errors import SchemaError
from tillmart.functions.amounts import nan_to_null


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise SchemaError(f"{source_name} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select exactly the columns in ``schema``, in schema order, and cast them to its types."""
    require_columns(df.columns, schema.names, source_name)
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    require_columns(df.columns, columns, "The input")
    return df.drop(*columns)


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    require_columns(df.columns, column_mapping, "The input")
    return df.withColumnsRenamed(dict(column_mapping))


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + name for name in df.columns))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since SQL targets do not support NaN."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(df[name]) for name in float_cols})


def fill_blank_text(df: DataFrame) -> DataFrame:
    """Replace nulls in all string columns with a single space, for targets that reject null strings."""
    return df.na.fill(" ")


def collect_calendar_keys(df: DataFrame, calendar_key: Column | str) -> list[int]:
    """Collect the distinct values of a day or month key. Their low cardinality makes them safe to collect."""
    return [value for (value,) in df.select(calendar_key).distinct().collect()]
