"""Aggregations over billing lines.

Jobs that need master data attributes first call `aggregate_lines` per customer or product, then
join, then `roll_up`. Partial aggregation before the shuffle avoids join skew: a customer or product
with a third of all lines is reduced to a few rows before the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from casetally import domain
from casetally.functions.amounts import (
    TOTAL_TYPE,
    or_zero,
    ptr_final,
    safe_divide,
    total,
    sum_or_zero,
    totals,
)
from casetally.functions.codes import is_credit_note, is_sale
from casetally.functions.columns import ColumnOrName, as_column, explode_rows
from casetally.functions.dates import year_label, year_start
from casetally.operators.masters import get_current_customers, get_sku_classes

Keys = Sequence[ColumnOrName]

# Report headers for the volume and revenue sums, mapped to their source fact columns.
VOLUME_HEADERS = {"HL": "hl", "CF": "caja_fisica", "CE": "caja_equivalente"}
REVENUE_HEADERS = {"GSI": "gsi", "EXCISE": "excise", "DSCTO": "descuento", "NR": "nr"}


def group_by_all(df: DataFrame, keys: Keys, measures: Sequence[Column]) -> DataFrame:
    """Group by all keys and compute the aggregate `measures`. Null keys are grouped together."""
    return df.groupBy(*map(as_column, keys)).agg(*measures)


def select_distinct_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the distinct key combinations. Unlike `count_distinct`, this includes null keys."""
    return df.select(*map(as_column, keys)).distinct()


def count_derived_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the row count in `total_filas`."""
    return df.agg(count("*").alias("total_filas"))


def aggregate_lines(
    lines: DataFrame, keys: Keys, amount_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `line_count`, any extra aggregates and the sum of each amount column per group."""
    return group_by_all(
        lines,
        keys,
        [count("*").alias("line_count"), *extra_aggs, *totals(*amount_cols)],
    )


def roll_up(
    aggregated_df: DataFrame,
    keys: Keys,
    amount_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Re-aggregate the output of `aggregate_lines` to a coarser grain."""
    line_count = F.sum("line_count").alias("line_count")
    return group_by_all(
        aggregated_df, keys, [line_count, *extra_aggs, *totals(*amount_cols)]
    )


def aggregate_by_year(
    lines: DataFrame, keys: Keys, amount_cols: Sequence[str]
) -> DataFrame:
    """Aggregate by `ano` (the year of sale as a string) and the keys."""
    by_year = aggregate_lines(
        lines, [year_start("fecha_venta").alias("ano"), *keys], amount_cols
    )
    return by_year.withColumn("ano", year_label("ano"))


def aggregate_by_territories(lines: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Aggregate by customer, stored month and every territory column of the fact table."""
    territory_cols = [
        name for pair in domain.STORED_TERRITORY_COLUMNS.values() for name in pair
    ]
    return aggregate_lines(lines, ["cliente_id", "mes", *territory_cols], amount_cols)


def document_count() -> Column:
    """Count distinct billing documents as `documents`."""
    return count_distinct(domain.DOCUMENT_KEY).alias("documents")


def customer_count() -> Column:
    """Count customers as `customers`. Requires at most one row per customer in each group."""
    return count("cliente_id").alias("customers")


def aliased_sums(headers: dict[str, str]) -> list[Column]:
    """Return the sum of each fact column, aliased to its report header."""
    return [total(column).alias(header) for header, column in headers.items()]


def sum_volume(lines: DataFrame, keys: Keys) -> DataFrame:
    """Sum hectolitres (`HL`), physical cases (`CF`) and equivalent cases (`CE`) per group."""
    return group_by_all(lines, keys, aliased_sums(VOLUME_HEADERS))


def sum_revenue(lines: DataFrame, keys: Keys) -> DataFrame:
    """Sum gross sales (`GSI`), `EXCISE`, discounts (`DSCTO`) and stored net revenue (`NR`)."""
    return group_by_all(lines, keys, aliased_sums(REVENUE_HEADERS))


def customer_material_month(lines: DataFrame) -> DataFrame:
    """Aggregate lines, documents, volume and revenue per customer, product and stored month."""
    keys = ["cliente_id", "material_id", "mes"]
    return aggregate_lines(
        lines, keys, [*domain.VOLUME_COLUMNS, *domain.REVENUE_COLUMNS], document_count()
    )


def sum_extended_measures(
    lines: DataFrame,
    keys: Keys,
    amount_cols: Sequence[str] = (*domain.COST_COLUMNS, *domain.INVOICE_AMOUNT_COLUMNS),
) -> DataFrame:
    """Sum cost, margin, tax and invoice amounts. Unit prices are summed only if in `amount_cols`."""
    return aggregate_lines(lines, keys, amount_cols)


def discount_breakdown(lines: DataFrame, keys: Keys) -> DataFrame:
    """Sum the discount and its components; add the unexplained `remainder` and `discount_rate`."""
    sums = group_by_all(
        lines, keys, totals("gsi", "descuento", *domain.DISCOUNT_COLUMNS)
    )
    remainder = or_zero("descuento") - sum(map(or_zero, domain.DISCOUNT_COLUMNS))
    return sums.withColumns(
        {
            "remainder": remainder.cast(TOTAL_TYPE),
            "discount_rate": safe_divide("descuento", "gsi"),
        }
    )


def net_of_credit_notes(
    lines: DataFrame, keys: Keys, amount_cols: Sequence[str] = ("hl", "nr")
) -> DataFrame:
    """Compute `sales_`, `credit_` and `net_` totals per amount, excluding other movement types."""
    measures = []
    for name in amount_cols:
        sales_total = sum_or_zero(name, is_sale())
        credit_total = sum_or_zero(name, is_credit_note())
        measures += [
            sales_total.alias(f"sales_{name}"),
            credit_total.alias(f"credit_{name}"),
            (sales_total + credit_total).cast(TOTAL_TYPE).alias(f"net_{name}"),
        ]
    return group_by_all(lines.filter(is_sale() | is_credit_note()), keys, measures)


def sales_by_week(lines: DataFrame, keys: Keys = ()) -> DataFrame:
    """Aggregate by year, week and weekday. Weeks stay as stored, since their calendar is unknown."""
    return aggregate_by_year(
        lines, ["semana", "semana_dia", *keys], ["hl", "caja_fisica", "nr"]
    )


def compare_porte_to_price(lines: DataFrame, keys: Keys) -> DataFrame:
    """Return total and per-case `porte` alongside the final price per case."""
    null_porte_count = count_if(col("porte").isNull()).alias("lines_without_porte")
    sums = aggregate_lines(
        lines, keys, ["porte", "caja_fisica", "gsi", "descuento"], null_porte_count
    )
    prices = {
        "porte_per_case": safe_divide("porte", "caja_fisica"),
        "ptr_final": ptr_final("gsi", "descuento", "caja_fisica"),
    }
    return sums.withColumns(prices).drop("gsi", "descuento")


def _roll_up_by_each_attribute(
    aggregated_df: DataFrame,
    attributes: Sequence[str],
    amount_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Unpivot the attributes and compute monthly totals per attribute value in a single pass."""
    attribute_rows = (
        {"attribute": lit(name), "attribute_value": col(name).cast("string")}
        for name in attributes
    )
    unpivoted_df = aggregated_df.select("*", explode_rows(*attribute_rows))
    return roll_up(
        unpivoted_df, ["attribute", "attribute_value", "mes"], amount_cols, *extra_aggs
    )


def sales_by_customer_attribute(
    lines: DataFrame, customers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute monthly totals and customer counts per value of each current customer attribute."""
    amount_cols = ["hl", "nr"]
    aggregated_df = aggregate_lines(lines, ["cliente_id", "mes"], amount_cols)
    enriched_df = aggregated_df.join(
        get_current_customers(customers, *attributes), "cliente_id", "left"
    )
    return _roll_up_by_each_attribute(
        enriched_df, attributes, amount_cols, customer_count()
    )


def sales_by_product_attribute(
    lines: DataFrame,
    materials: DataFrame,
    sku_master: DataFrame,
    material_attributes: Sequence[str],
    sku_attributes: Sequence[str],
) -> DataFrame:
    """Compute monthly totals per value of each attribute from the material and SKU masters."""
    amount_cols = ["hl", "caja_fisica", "nr"]
    aggregated_df = aggregate_lines(lines, ["material_id", "mes"], amount_cols)
    aggregated_df = aggregated_df.join(
        materials.select("material_id", *material_attributes), "material_id", "left"
    )
    if sku_attributes:
        aggregated_df = aggregated_df.join(
            get_sku_classes(sku_master, *sku_attributes), "material_id", "left"
        )
    return _roll_up_by_each_attribute(
        aggregated_df, [*material_attributes, *sku_attributes], amount_cols
    )
