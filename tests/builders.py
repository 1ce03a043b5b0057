"""Builders for small test tables that need only the values relevant to a test."""

import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casetally.sources.tables import TABLE_NAMES
from tests.support import get_data_dir

DEFAULT_SALE = {
    "numero_documento_venta": 1,
    "posicion_venta": 10,
    "cliente_id": 1,
    "material_id": 1,
    "fecha_venta": "2026-01-15",
    "indicadores_comerciales": 1,
    "agrupador": "Venta",
    "estratificacion": "Cervezas",
    "direccion": "PE Dir Centro Orient",
    "gerencia": "G0",
    "hl": 1,
    "caja_fisica": 1,
    "gsi": 100,
    "descuento": 0,
    "nr": 100,
    "fecha_carga": "2026-01-16 03:00",
}


def make_sale(**overrides) -> dict:
    """Build an official sale row with the given overrides. `mes` defaults to the month of sale."""
    row = {**DEFAULT_SALE, **overrides}
    sale_date = row["fecha_venta"]
    return {"mes": sale_date and str(sale_date)[:7].replace("-", ""), **row}


def make_change(number: int, operation: str, **overrides) -> dict:
    """Build a change record for a billing line."""
    return make_sale(cambio_id=number, operacion=operation, **overrides)


@cache
def _read_arrow_schema(name: str) -> pa.Schema:
    return pq.ParquetDataset(
        f"{get_data_dir('sf0.001')}/{name}.parquet"
    ).schema.remove_metadata()


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return round(Decimal(str(value)), data_type.scale)
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    return (
        datetime.fromisoformat(str(value))
        if pa.types.is_timestamp(data_type)
        else value
    )


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's full schema. Omitted columns are null."""
    schema = _read_arrow_schema(name)
    column_types = dict(zip(schema.names, schema.types, strict=True))
    typed_rows = [
        {
            column: _coerce_value(value, column_types[column])
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the named table's full schema."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), _read_spark_schema(spark, name)
    )


@cache
def _read_spark_schema(spark: SparkSession, name: str):
    return spark.read.parquet(f"{get_data_dir('sf0.001')}/{name}.parquet").schema


def source(spark: SparkSession, **tables: Iterable[Mapping]) -> dict[str, DataFrame]:
    """Build an in-memory job source from the given tables."""
    return {name: make_dataframe(spark, name, rows) for name, rows in tables.items()}


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each table as one Parquet file. Tables missing from `tables` are written empty."""
    for name in TABLE_NAMES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_batches(data_dir: Path, name: str, *batches: Iterable[Mapping]) -> str:
    """Append one Parquet file per batch to the named table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        file_index = len(list(table_dir.iterdir()))
        path = table_dir / f"delivery-{file_index}.parquet"
        pq.write_table(make_arrow_table(name, rows), path)
        os.utime(path, (file_index + 1, file_index + 1))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
