"""Parse the raw lines of daily billing files."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, split, when

from casetally.domain import LINE_KEY, REVENUE_COLUMNS, VOLUME_COLUMNS
from casetally.functions.columns import all_not_null
from casetally.functions.text import trim_to_null, strict_cast
from casetally.sources.schemas import declared_schema, require_columns

# Fields in file order. The files are pipe-delimited, with no header or quoting.
EXTRACT_SCHEMA = declared_schema(
    (
        *LINE_KEY,
        "cliente_id",
        "material_id",
        "indicadores_comerciales",
        "fecha_venta",
        "direccion",
        "gerencia",
        "unidad_negocio_revenue_1yp",
        "agrupador",
        "estratificacion",
        *VOLUME_COLUMNS,
        *REVENUE_COLUMNS,
    )
)
RAW_COLUMNS = ("linea_id", "archivo", "texto")


def parse_billing_lines(raw_df: DataFrame) -> DataFrame:
    """Parse each raw line into typed columns, recording any rejection reason in `problem`.

    The reason is the first that applies: 'malformed' (no text, or the wrong number of fields),
    'bad_value' (a field that can't be cast to its type) or 'missing_key' (no document, line number
    or sale date). It is null for valid lines.
    """
    require_columns(raw_df, RAW_COLUMNS, "the billing extract")
    tokens = col("_pieces")
    raw_values = {
        field.name: trim_to_null(get(tokens, index))
        for index, field in enumerate(EXTRACT_SCHEMA)
    }
    typed_values = {
        field.name: strict_cast(raw_values[field.name], field.dataType.simpleString())
        for field in EXTRACT_SCHEMA
    }
    cast_failures = (
        value.isNotNull() & col(name).isNull() for name, value in raw_values.items()
    )
    rejection_reason = (
        when(tokens.isNull() | (size(tokens) != len(EXTRACT_SCHEMA)), "malformed")
        .when(reduce(operator.or_, cast_failures), "bad_value")
        .when(~all_not_null(*LINE_KEY, "fecha_venta"), "missing_key")
    )
    return (
        raw_df.withColumn("_pieces", split("texto", r"\|"))
        .withColumns(typed_values)
        .select(*RAW_COLUMNS, *EXTRACT_SCHEMA.names, rejection_reason.alias("problem"))
    )
