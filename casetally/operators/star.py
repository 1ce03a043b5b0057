"""Star schema joins between the billing fact table and its master tables.

The tables share many column names, so joined columns get a prefix: `cliente_`, `material_` or
`sku_`. All joins are left joins, so unmatched lines get null attributes. The basic joins match on
id alone, so duplicate ids in a master cause fan-out; to prevent that, deduplicate the master first,
for example with `masters.get_current_customers`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from casetally.domain import TERRITORY_COLUMNS
from casetally.functions.columns import quoted
from casetally.operators.joins import join_small_lookup, join_spread
from casetally.operators.masters import get_current_customers, get_monthly_customers
from casetally.sources.schemas import require_columns
from casetally.sources.tables import Tables

Attributes = Sequence[str] | None


def _prepare_lookup(
    master_df: DataFrame, key: str, attributes: Attributes, prefix: str, label: str
) -> DataFrame:
    if attributes is None:
        attributes = [name for name in master_df.columns if name != key]
    require_columns(master_df, [key, *attributes], label)
    return master_df.select(
        key, *(quoted(name).alias(prefix + name) for name in attributes)
    )


def _require_join_key(sales_df: DataFrame, key: str) -> DataFrame:
    return require_columns(sales_df, [key], "the billing lines")


def join_materials(
    sales_df: DataFrame, materials_df: DataFrame, attributes: Attributes = None
) -> DataFrame:
    """Join the given product master columns (all by default) as `material_<name>`."""
    lookup_df = _prepare_lookup(
        materials_df, "material_id", attributes, "material_", "the product master"
    )
    return join_small_lookup(
        _require_join_key(sales_df, "material_id"), lookup_df, ["material_id"]
    )


def join_customers(
    sales_df: DataFrame,
    customers_df: DataFrame,
    attributes: Attributes = None,
    spread: bool = False,
) -> DataFrame:
    """Join the given customer master columns (all by default) as `cliente_<name>`.

    Adaptive query execution handles skewed customers at no extra cost, so by default the join is
    salted only when AQE skew handling is disabled. This applies to the master as stored; if it has
    been aggregated per customer, set `spread` to force salting.
    """
    lookup_df = _prepare_lookup(
        customers_df, "cliente_id", attributes, "cliente_", "the customer master"
    )
    aqe_settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if not spread and all(
        sales_df.sparkSession.conf.get(name) == "true" for name in aqe_settings
    ):
        return _require_join_key(sales_df, "cliente_id").join(
            lookup_df, "cliente_id", "left"
        )
    return join_spread(
        _require_join_key(sales_df, "cliente_id"), lookup_df, ["cliente_id"]
    )


def join_sku_master(
    sales_df: DataFrame, sku_master_df: DataFrame, attributes: Attributes = None
) -> DataFrame:
    """Join the given SKU classification columns (all by default) as `sku_<name>`."""
    lookup_df = _prepare_lookup(
        sku_master_df, "sku", attributes, "sku_", "the SKU classification"
    )
    renamed_df = lookup_df.withColumnRenamed("sku", "material_id")
    return join_small_lookup(
        _require_join_key(sales_df, "material_id"), renamed_df, ["material_id"]
    )


def star_join(tables: Tables) -> DataFrame:
    """Join the fact table to all columns of its three master tables."""
    star = join_customers(tables.sales, tables.customers)
    star = join_materials(star, tables.materials)
    return join_sku_master(star, tables.sku_master)


def join_customer_snapshot(
    sales_df: DataFrame,
    snapshots_df: DataFrame,
    attributes: Sequence[str],
    month: str | None = None,
    spread: bool = True,
) -> DataFrame:
    """Join the customer snapshot for each line's stored month, or for a fixed `month`.

    The join never fans out and never falls back to another month; `matched` distinguishes a missing
    snapshot from one with null attributes. Set `spread=False` to skip salting for rows that are
    already aggregated per customer and therefore have no hot keys.
    """
    join_keys = ["cliente_id", "mes"]
    if month is not None:
        snapshots_df = snapshots_df.filter(col("mes") == month)
        join_keys = ["cliente_id"]
    lookup_df = get_monthly_customers(snapshots_df, *attributes).select(
        *join_keys,
        lit(True).alias("matched"),
        *(col(name).alias(f"cliente_{name}") for name in attributes),
    )
    joined_df = (
        join_spread(sales_df, lookup_df, join_keys)
        if spread
        else sales_df.join(lookup_df, join_keys, "left")
    )
    return joined_df.fillna({"matched": False})


def join_current_territory(
    df: DataFrame, customers_df: DataFrame, spread: bool = False
) -> DataFrame:
    """Join the customer's latest division and area. Set `spread` to salt unaggregated lines."""
    current_df = get_current_customers(customers_df, "direccion", "gerencia")
    lookup_df = current_df.toDF("cliente_id", *TERRITORY_COLUMNS["current"])
    join_keys = ["cliente_id"]
    return (
        join_spread(df, lookup_df, join_keys)
        if spread
        else df.join(lookup_df, join_keys, "left")
    )


def territory_columns(basis: str) -> dict[str, Column]:
    """Return `direccion` and `gerencia` for a basis: 'at_sale', 'historia', 'venta' or 'current'."""
    if basis not in TERRITORY_COLUMNS:
        raise ValueError(
            f"Unknown basis {basis!r}; choose from {', '.join(TERRITORY_COLUMNS)}"
        )
    division, area = TERRITORY_COLUMNS[basis]
    return {"direccion": col(division), "gerencia": col(area)}


def attribute_territory(star: DataFrame, basis: str) -> DataFrame:
    """Set `direccion` and `gerencia` for a basis. 'current' requires the customer join."""
    return star.withColumns(territory_columns(basis))


def project_quoted_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by their exact names, such as 'Agrupador (Tipo 2.0)'."""
    return require_columns(df, columns, "the table").select(*map(quoted, columns))
