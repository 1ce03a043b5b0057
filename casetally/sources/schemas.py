"""Declared column types of the billing fact table, and schema validation for job inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from casetally import domain

AMOUNT_TYPE = DecimalType(18, 4)

SALES_TYPES = {
    "numero_documento_venta": LongType(),
    "posicion_venta": IntegerType(),
    "cliente_id": LongType(),
    "material_id": LongType(),
    "fecha_venta": DateType(),
    "mes": StringType(),
    "anomes": StringType(),
    "semana": IntegerType(),
    "semana_dia": IntegerType(),
    "indicadores_comerciales": IntegerType(),
    "agrupador": StringType(),
    "estratificacion": StringType(),
    "estado_venta": StringType(),
    "clase_venta": StringType(),
    **{
        name: StringType()
        for pair in domain.STORED_TERRITORY_COLUMNS.values()
        for name in pair
    },
    "unidad_negocio_revenue_1yp": StringType(),
    **dict.fromkeys(
        (*domain.VOLUME_COLUMNS, *domain.REVENUE_COLUMNS, *domain.DISCOUNT_COLUMNS),
        AMOUNT_TYPE,
    ),
    **dict.fromkeys(
        ("ptr", "ptc", *domain.COST_COLUMNS, *domain.INVOICE_AMOUNT_COLUMNS),
        AMOUNT_TYPE,
    ),
    "glosa": StringType(),
    "fecha_carga": TimestampNTZType(),
}

# A CDC record holds a sequence number and an operation, followed by the line's after-image.
CHANGE_TYPES = {"cambio_id": LongType(), "operacion": StringType(), **SALES_TYPES}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def declared_schema(columns: Iterable[str]) -> StructType:
    """Return the declared schema for the given columns of the fact table or its change feed."""
    return StructType([StructField(name, CHANGE_TYPES[name]) for name in columns])


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing all missing columns. Extra columns are allowed."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [
        name for name in dict.fromkeys(columns) if name.lower() not in actual_columns
    ]
    if missing:
        raise SchemaError(f"Missing from {label}: {', '.join(missing)}")
    return df


def require_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing missing columns or type mismatches."""
    require_columns(df, schema.names, label)
    actual_types = {name.lower(): type_name for name, type_name in df.dtypes}
    mismatches = [
        f"{field.name} is {actual_types[field.name.lower()]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name.lower()] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"Wrong types in {label}: {'; '.join(mismatches)}")
    return df
