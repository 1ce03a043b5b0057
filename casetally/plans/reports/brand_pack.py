"""The brand and pack report: volume, revenue and price per case by territory and product."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from casetally.domain import LINE_KEY, SALE, TERRITORY_COLUMNS
from casetally.functions.amounts import (
    discount_per_case,
    ptr_base,
    ptr_final,
    safe_divide,
)
from casetally.functions.codes import is_credit_note
from casetally.functions.dates import day_label, month_label, year_label
from casetally.operators.aggregates import (
    REVENUE_HEADERS,
    VOLUME_HEADERS,
    count_derived_rows,
)
from casetally.operators.dimensions import (
    Dimension,
    Grain,
    SourceTable,
    join_masters,
    get_grain_columns,
    project_dimensions,
    summarize,
)
from casetally.operators.filters import Scope, filter_movement, filter_scope
from casetally.operators.masters import get_current_customers, get_sku_classes
from casetally.operators.star import (
    attribute_territory,
    join_current_territory,
    join_customer_snapshot,
)
from casetally.sources.tables import (
    CUSTOMERS,
    SKU_MASTER,
    Source,
    Tables,
    resolve_locations,
)

# Grouping keys, in output order. Brand and pack come from the SKU classification, not the product
# master; year and month are derived from the sale date, not the stored `mes` column.
MONTHLY_GRAIN = {
    "direccion": Dimension(SourceTable.LINE, "direccion"),
    "gerencia": Dimension(SourceTable.LINE, "gerencia"),
    "centro": Dimension(SourceTable.CUSTOMER, "centro"),
    "UN_META": Dimension(SourceTable.CUSTOMER, "unidad_negocio_revenue_volumen_meta"),
    "UN_1YP": Dimension(SourceTable.LINE, "unidad_negocio_revenue_1yp"),
    "agrupador": Dimension(SourceTable.LINE, "agrupador"),
    "estratificacion": Dimension(SourceTable.LINE, "estratificacion"),
    "marca": Dimension(SourceTable.SKU, "marca"),
    "marca_gpa": Dimension(SourceTable.SKU, "marca_gpa"),
    "pack": Dimension(SourceTable.SKU, "pack"),
    "material_id": Dimension(SourceTable.LINE, "material_id"),
    "nombre_sku": Dimension(SourceTable.MATERIAL, "nombre"),
    "Agrupador (Sku)": Dimension(SourceTable.SKU, "agrupador_sku"),
    "Agrupador (Tipo 2.0)": Dimension(SourceTable.SKU, "agrupador_tipo_2_0"),
    "premium": Dimension(SourceTable.SKU, "kpi_premium"),
    "multipack": Dimension(SourceTable.SKU, "ms_ss"),
    "ano": Dimension(SourceTable.LINE, "fecha_venta", year_label),
    "mes": Dimension(SourceTable.LINE, "fecha_venta", month_label),
}

# At daily grain, area comes from the customer master; division still comes from the billing line.
DAILY_GRAIN = {
    **MONTHLY_GRAIN,
    "gerencia": Dimension(SourceTable.CUSTOMER, "gerencia"),
    "dia": Dimension(SourceTable.LINE, "fecha_venta", day_label),
    "semana": Dimension(SourceTable.LINE, "semana"),
}

MEASURES = {**VOLUME_HEADERS, **REVENUE_HEADERS}


@dataclass(frozen=True)
class ReportView:
    """Options that control how the report attributes billing lines.

    Attributes:
        territory: Source of a line's division and area: the values stored on the line ('at_sale',
            'historia' or 'venta') or the customer's 'current' territory. The scope's division
            filter uses the same source.
        customers: Source of customer attributes: every 'master' row matching the customer id, only
            the 'newest' row, or the 'monthly' snapshot for the line's stored month.
        movements: Handling of movement types: 'separate' rows for each type, credit notes 'netted'
            against sales, or 'sales' only.
    """

    territory: str = "at_sale"
    customers: str = "master"
    movements: str = "separate"

    def __post_init__(self):
        for value, choices in (
            (self.territory, TERRITORY_COLUMNS),
            (self.customers, ("master", "newest", "monthly")),
            (self.movements, ("separate", "netted", "sales")),
        ):
            if value not in choices:
                raise ValueError(
                    f"Unknown view {value!r}; choose from {', '.join(choices)}"
                )


def _load_view_inputs(
    spark: SparkSession, source: Source, scope: Scope, view: ReportView, grain: Grain
) -> tuple[DataFrame, Tables, Grain]:
    """Return the in-scope billing lines, master tables and grain for the given view."""
    tables = Tables(spark, source, scope.period)
    lines = filter_movement(
        tables.sales, include_credit_notes=view.movements != "sales"
    )
    if view.movements == "netted":
        lines = lines.withColumn(
            "agrupador", when(is_credit_note(), SALE).otherwise(col("agrupador"))
        )
    if view.territory == "current":
        lines = filter_scope(lines, replace(scope, division=()))
        lines = join_current_territory(lines, tables.customers, spread=True)
    if view.territory != "at_sale":
        lines = attribute_territory(lines, view.territory).drop(
            *TERRITORY_COLUMNS["current"]
        )
    lines = filter_scope(lines, scope)

    customer_columns = get_grain_columns(SourceTable.CUSTOMER, grain)
    if view.customers == "newest":
        current_customers = get_current_customers(tables.customers, *customer_columns)
        tables = Tables(
            spark, {**resolve_locations(source), CUSTOMERS: current_customers}
        )
    elif view.customers == "monthly":
        lines = join_customer_snapshot(
            lines, tables.customer_snapshots, customer_columns
        )
        snapshot_dimensions = {
            header: Dimension(SourceTable.LINE, dimension.star_column)
            for header, dimension in grain.items()
            if dimension.origin is SourceTable.CUSTOMER
        }
        grain = {**grain, **snapshot_dimensions}
    return lines, tables, grain


def _add_price_columns(summary: DataFrame) -> DataFrame:
    return summary.withColumns(
        {
            "PTR_Base": ptr_base("GSI", "CF"),
            "Dscto_CF": discount_per_case("DSCTO", "CF"),
            "PTR_Final": ptr_final("GSI", "DSCTO", "CF"),
        }
    )


def monthly_brand_pack_report(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = Scope(),
    view: ReportView = ReportView(),
) -> DataFrame:
    """Report monthly volume, revenue and case price by territory, business unit, brand and pack.

    By default, movement type is a grouping key, so credit notes get separate rows. Master tables
    are joined on id alone, so duplicate ids cause join fan-out and inflate the totals.
    `audit_report_inflation` measures this, and `reconciled_brand_pack_report` avoids it.
    """
    return _add_price_columns(
        summarize(
            *_load_view_inputs(spark, source, scope, view, MONTHLY_GRAIN), MEASURES
        )
    )


def daily_brand_pack_report(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = Scope(),
    view: ReportView = ReportView(),
) -> DataFrame:
    """Build the brand and pack report at daily grain, taking area from the customer master."""
    return _add_price_columns(
        summarize(*_load_view_inputs(spark, source, scope, view, DAILY_GRAIN), MEASURES)
    )


def reconciled_brand_pack_report(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = Scope(),
    view: ReportView = ReportView(customers="newest"),
) -> DataFrame:
    """Build the brand and pack report without join fan-out, adding total and per-case `porte`.

    Master tables are deduplicated by id before the join, so the totals match the fact table.
    A view with `customers='master'` is therefore treated as 'newest'.
    """
    if view.customers == "master":
        view = replace(view, customers="newest")
    sku_classes = get_sku_classes(
        Tables(spark, source).sku_master,
        *get_grain_columns(SourceTable.SKU, MONTHLY_GRAIN),
    )
    source = {
        **resolve_locations(source),
        SKU_MASTER: sku_classes.withColumnRenamed("material_id", "sku"),
    }
    measures = {**MEASURES, "PORTE": "porte"}
    summary = summarize(
        *_load_view_inputs(spark, source, scope, view, MONTHLY_GRAIN), measures
    )
    return _add_price_columns(summary).withColumn(
        "Porte_CF", safe_divide("PORTE", "CF")
    )


def monthly_grain_count(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = Scope(),
    view: ReportView = ReportView(),
) -> DataFrame:
    """Count the rows in the monthly brand and pack report to size it before an export."""
    return count_derived_rows(
        summarize(*_load_view_inputs(spark, source, scope, view, MONTHLY_GRAIN), {})
    )


def daily_grain_count(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = Scope(),
    view: ReportView = ReportView(),
) -> DataFrame:
    """Count the rows in the daily brand and pack report to size it before an export."""
    return count_derived_rows(
        summarize(*_load_view_inputs(spark, source, scope, view, DAILY_GRAIN), {})
    )


def brand_pack_lines(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = Scope(),
    view: ReportView = ReportView(),
) -> DataFrame:
    """Return the report's underlying billing lines, using its headers, for drill-down."""
    lines, tables, grain = _load_view_inputs(spark, source, scope, view, MONTHLY_GRAIN)
    enriched = join_masters(lines, tables, grain, spread=view.customers == "newest")
    return project_dimensions(enriched, grain, *LINE_KEY, *MEASURES.values())
