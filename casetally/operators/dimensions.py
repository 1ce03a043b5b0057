"""Star schema reports, each defined by its grain: a mapping from headers to dimensions."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from casetally.functions.amounts import totals
from casetally.functions.columns import quoted
from casetally.functions.dates import month_label, month_start, year_label
from casetally.operators.aggregates import (
    select_distinct_keys,
    group_by_all,
    aliased_sums,
)
from casetally.operators.joins import fits_broadcast
from casetally.operators.masters import get_customer_versions
from casetally.operators.star import join_customers, join_materials, join_sku_master
from casetally.sources.schemas import require_columns
from casetally.sources.tables import Tables


class SourceTable(Enum):
    """The source table of a dimension. The value is its column prefix after the star join."""

    LINE = ""
    CUSTOMER = "cliente_"
    MATERIAL = "material_"
    SKU = "sku_"


@dataclass(frozen=True)
class Dimension:
    """A column of a star schema table, optionally formatted by a `label` function."""

    origin: SourceTable
    column: str
    label: Callable[[Column], Column] | None = None

    @property
    def star_column(self) -> str:
        """The column name after its table is joined to the fact table."""
        return self.origin.value + self.column

    def value(self) -> Column:
        """Return the dimension's column expression, with `label` applied if set."""
        raw_column = quoted(self.star_column)
        return self.label(raw_column) if self.label else raw_column


Grain = Mapping[str, Dimension]


def get_grain_columns(origin: SourceTable, grain: Grain) -> list[str]:
    """Return the distinct columns that the grain needs from one source table."""
    return list(
        dict.fromkeys(dim.column for dim in grain.values() if dim.origin is origin)
    )


def _join_product_masters(df: DataFrame, tables: Tables, grain: Grain) -> DataFrame:
    if attributes := get_grain_columns(SourceTable.MATERIAL, grain):
        df = join_materials(df, tables.materials, attributes)
    if attributes := get_grain_columns(SourceTable.SKU, grain):
        df = join_sku_master(df, tables.sku_master, attributes)
    return df


def join_masters(
    lines: DataFrame, tables: Tables, grain: Grain, spread: bool = False
) -> DataFrame:
    """Join only the master tables and columns that the grain uses.

    Set `spread` when the customer master is a computed DataFrame; see `join_customers`.
    """
    if attributes := get_grain_columns(SourceTable.CUSTOMER, grain):
        lines = join_customers(lines, tables.customers, attributes, spread)
    return _join_product_masters(lines, tables, grain)


def project_dimensions(
    star_df: DataFrame, grain: Grain, *extra_columns: str
) -> DataFrame:
    """Select the grain's dimensions, aliased to their headers, followed by `extra_columns`."""
    return star_df.select(
        *(dim.value().alias(header) for header, dim in grain.items()), *extra_columns
    )


def summarize(
    lines: DataFrame, tables: Tables, grain: Grain, measures: Mapping[str, str]
) -> DataFrame:
    """Aggregate lines to the grain, summing each measure under its header.

    Master tables are joined on id alone, so a line counts once per matching master row. Identical
    customer rows are deduplicated before the join and the sums are scaled by the duplicate count,
    which avoids join fan-out when the master repeats each customer every month. Product attributes
    are joined after aggregating by product id, so those long strings are never hashed or shuffled
    per line. If the customers are too large to broadcast, lines are also pre-aggregated per
    customer, so a hot customer key has no more rows than the report itself.
    """
    amounts = list(measures.values())
    require_columns(
        lines,
        [*get_grain_columns(SourceTable.LINE, grain), *amounts],
        "the billing lines",
    )
    keys, multiplier = _get_line_grouping_keys(grain.values()), lit(1)
    if attributes := get_grain_columns(SourceTable.CUSTOMER, grain):
        versions = get_customer_versions(tables.customers, *attributes)
        if not fits_broadcast(versions):
            non_customer_dims = [
                dim for dim in grain.values() if dim.origin is not SourceTable.CUSTOMER
            ]
            customer_dim = Dimension(SourceTable.LINE, "cliente_id")
            lines = _aggregate_or_distinct(
                lines,
                _get_line_grouping_keys([customer_dim, *non_customer_dims]),
                totals(*amounts),
            )
        lines = join_customers(lines, versions)
        if amounts:
            keys, multiplier = [*keys, "cliente_copies"], coalesce(
                "cliente_copies", multiplier
            )

    aggregated = _aggregate_or_distinct(lines, keys, totals(*amounts))
    aggregated = aggregated.withColumns(
        {name: col(name) * multiplier for name in amounts}
    )
    labelled = project_dimensions(
        _join_product_masters(aggregated, tables, grain), grain, *amounts
    )
    return _aggregate_or_distinct(labelled, list(grain), aliased_sums(measures))


def _get_line_grouping_keys(dimensions: Collection[Dimension]) -> list[Column]:
    """Return the fewest, coarsest line and customer grouping keys that determine the grain."""
    keys = {}
    for dim in dimensions:
        name = (
            "material_id"
            if dim.origin in (SourceTable.MATERIAL, SourceTable.SKU)
            else dim.star_column
        )
        keys[name] = col(name)
    date_labels = {dim.label for dim in dimensions if dim.star_column == "fecha_venta"}
    if date_labels and date_labels <= {year_label, month_label}:
        keys["fecha_venta"] = month_start("fecha_venta").alias("fecha_venta")
    return list(keys.values())


def _aggregate_or_distinct(
    df: DataFrame, keys: list, measures: list[Column]
) -> DataFrame:
    return (
        group_by_all(df, keys, measures) if measures else select_distinct_keys(df, keys)
    )
