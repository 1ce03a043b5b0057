"""Key discovery from the data itself, since the documented keys are only approximate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetally.domain import LINE_KEY
from casetally.operators.foreign_keys import foreign_keys
from casetally.operators.inclusion import find_inclusion_dependencies
from casetally.operators.unique_keys import find_key_violations, minimal_keys
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import (
    CUSTOMER_SNAPSHOTS,
    CUSTOMERS,
    MATERIALS,
    SALES,
    SKU_MASTER,
    Source,
    Tables,
)

KEY_CANDIDATES = (
    "agrupador",
    "caja_fisica",
    "cliente_id",
    "fecha_carga",
    "fecha_venta",
    "material_id",
    *LINE_KEY,
)


def discover_line_keys(
    spark: SparkSession,
    source: Source,
    *,
    name: str = SALES,
    columns: Sequence[str] = KEY_CANDIDATES,
    allowances_bp: Sequence[int] = (0, 25, 100),
    period: Period = ALL_TIME,
) -> DataFrame:
    """Find the minimal exact and approximate unique keys of the named table.

    Exact duplicate rows count once. A column set qualifies if its `surplus_rows` (row count minus
    distinct key values) is at most `allowed_bp` basis points of the row count. `repeated_values`
    counts the key values that occur more than once.
    """
    df = Tables(spark, source, period).stored(name)
    return spark.createDataFrame(
        [
            {
                **vars(key),
                "key_columns": ",".join(key.columns),
                "key_size": len(key.columns),
            }
            for key in minimal_keys(df, columns, allowances_bp)
        ],
        "allowed_bp int, key_columns string, key_size int, "
        "row_count long, surplus_rows long, repeated_values long",
    )


def explain_near_keys(
    spark: SparkSession,
    source: Source,
    *,
    name: str = SALES,
    columns: Sequence[str] = KEY_CANDIDATES,
    allowed_bp: int = 100,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Report why each approximate key is not unique and which extra column would help most.

    The keys are those that `discover_line_keys` finds for one tolerance. Every column of the table,
    candidate or not, is evaluated on the rows with duplicate key values, reporting how many of the
    key's `repeated_values` differ in that column and the surplus that would remain after adding it.
    """
    df = Tables(spark, source, period).stored(name)
    return find_key_violations(
        df, [key.columns for key in minimal_keys(df, columns, [allowed_bp])]
    )


def discover_join_keys(
    spark: SparkSession,
    source: Source,
    *,
    names: Sequence[str] = (SALES, CUSTOMERS, MATERIALS, SKU_MASTER),
    min_containment: float = 0.5,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Find candidate join keys across the named tables, with each join's row loss and fan-out.

    Matching is based on values alone. A child column is paired with each integer or string column
    of another table that contains at least `min_containment` of its distinct values.
    """
    tables = Tables(spark, source, period)
    return find_inclusion_dependencies(
        {name: tables.stored(name) for name in names}, min_containment
    )


def discover_foreign_keys(
    spark: SparkSession,
    source: Source,
    *,
    name: str = SALES,
    masters: Sequence[str] = (CUSTOMERS, CUSTOMER_SNAPSHOTS, MATERIALS, SKU_MASTER),
    min_containment: float = 0.5,
    allowed_bp: int = 500,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Find foreign keys, including composite ones, that join each master roughly many-to-one.

    Matching is based on values alone, so a monthly master is found to need both customer and month.
    The master's columns must uniquely identify all but `allowed_bp` basis points of its distinct
    rows. `unmatched_rows` would have no match in the join, and `multiplied_rows` would fan out.
    """
    tables = Tables(spark, source, period)
    parent_dfs = {master: tables.stored(master) for master in masters}
    return foreign_keys(tables.stored(name), parent_dfs, min_containment, allowed_bp)
