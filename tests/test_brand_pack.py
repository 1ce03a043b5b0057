"""Tests for the brand and pack report and its row counts against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from casetally import Scope, Tables
from casetally.functions.dates import year_label
from casetally.operators.dimensions import Dimension, SourceTable, summarize
from casetally.plans.reports import (
    daily_grain_count,
    monthly_brand_pack_report,
    monthly_grain_count,
    reconciled_brand_pack_report,
)
from casetally.plans.reports.brand_pack import ReportView
from casetally.sources.schemas import SchemaError
from tests.builders import make_dataframe, make_sale, source
from tests.support import assert_rows_equal, get_data_dir

CUSTOMER = {"cliente_id": 1, "mes": "202612", "gerencia": "G1", "centro": "C1"}
METRIC_COLUMNS = ("CF", "GSI", "DSCTO", "PTR_Base", "Dscto_CF", "PTR_Final")


def make_priced_sale(sale_date, cases, gross, discount, **overrides):
    return make_sale(
        fecha_venta=sale_date,
        caja_fisica=cases,
        gsi=gross,
        descuento=discount,
        **overrides,
    )


@pytest.fixture(scope="module")
def tables(spark):
    return source(
        spark,
        dm_venta=[
            make_priced_sale("2025-01-01", 10, 1000, -100),
            make_priced_sale("2025-01-20", 30, 1500, -100, mes="202503"),
            make_priced_sale("2025-01-20", 5, 500, None, gerencia="G1"),
            make_priced_sale("2025-01-20", -2, -200, 20, agrupador="Nota De Crédito"),
            make_priced_sale("2026-12-31", 0, 50, -5, cliente_id=9, material_id=9),
            make_priced_sale("2027-01-01", 1, 10, 0),
            make_priced_sale("2025-01-01", 1, 10, 0, indicadores_comerciales=None),
            make_priced_sale("2025-01-01", 1, 10, 0, estratificacion="Envases"),
            make_priced_sale("2025-01-01", 1, 10, 0, direccion="Sur"),
        ],
        dm_cliente=[CUSTOMER],
        dm_material=[{"material_id": 1, "nombre": "Lager", "marca": "not this brand"}],
        revenue_maestro_sku=[{"sku": 1, "marca": "Brand", "agrupador_tipo_2_0": "Can"}],
    )


def test_report_metrics(spark, tables):
    assert_rows_equal(
        monthly_brand_pack_report(spark, tables).select(
            "ano", "mes", "marca", *METRIC_COLUMNS
        ),
        [
            ("2025", "01", "Brand", 40, 2500, -200, 62.5, -5.0, 57.5),
            ("2025", "01", "Brand", 5, 500, None, 100.0, None, None),
            ("2025", "01", "Brand", -2, -200, 20, 100.0, -10.0, 90.0),
            ("2026", "12", None, 0, 50, -5, None, None, None),
        ],
    )


def test_monthly_count_uses_sales_line_area_and_daily_count_uses_customer_area(
    spark, tables
):
    assert_rows_equal(monthly_grain_count(spark, tables), [(4,)])
    assert_rows_equal(daily_grain_count(spark, tables), [(4,)])


def test_duplicate_customer_doubles_totals_unless_reconciled(spark, tables):
    duplicated_tables = {
        **tables,
        "dm_cliente": make_dataframe(spark, "dm_cliente", [CUSTOMER, CUSTOMER]),
    }
    unreconciled_df = monthly_brand_pack_report(spark, duplicated_tables).select(
        "CF", "PTR_Base"
    )
    assert_rows_equal(
        unreconciled_df, [(80, 62.5), (10, 100.0), (-4, 100.0), (0, None)]
    )
    assert_rows_equal(monthly_grain_count(spark, duplicated_tables), [(4,)])
    reconciled_df = reconciled_brand_pack_report(spark, duplicated_tables).select("CF")
    assert_rows_equal(reconciled_df, [(40,), (5,), (-2,), (0,)])


def test_duplicates_of_skewed_customer_are_weighted_to_avoid_join_explosion(
    spark, tables
):
    def replicate_rows(df):
        return df.withColumn("n", explode(sequence(lit(1), lit(100_000)))).drop("n")

    skewed_tables = {
        **tables,
        **{name: replicate_rows(tables[name]) for name in ("dm_venta", "dm_cliente")},
    }
    assert_rows_equal(
        monthly_brand_pack_report(spark, skewed_tables).agg(F.sum("CF")),
        [(43 * 10**10,)],
    )
    assert_rows_equal(daily_grain_count(spark, skewed_tables), [(4,)])


def test_monthly_count_matches_report_row_count(spark):
    data_dir = get_data_dir("sf0.001")
    row_count = monthly_brand_pack_report(spark, data_dir).count()
    assert row_count > 0
    assert_rows_equal(monthly_grain_count(spark, data_dir), [(row_count,)])


@pytest.mark.parametrize(
    "scope",
    [
        Scope(division="Sur"),
        Scope(categories=["Envases"]),
        Scope(commercial="excluded"),
        Scope(start=date(2027, 1, 1), end=date(2027, 1, 1)),
    ],
)
def test_each_scope_filter_can_be_overridden(spark, tables, scope):
    assert_rows_equal(
        monthly_brand_pack_report(spark, tables, scope=scope).select("GSI"), [(10,)]
    )


def test_late_arriving_line_is_reported_under_sale_date(spark, tables):
    report = monthly_brand_pack_report(
        spark, tables, scope=Scope(end=date(2025, 1, 31))
    )
    assert_rows_equal(report.agg(F.sum("CF")), [(43,)])


@pytest.mark.parametrize(("divisions", "cases"), [(["Sur", "Norte"], 3), ([], 15)])
def test_scope_accepts_multiple_or_all_divisions(spark, tables, divisions, cases):
    cases_by_division = {"Sur": 1, "Norte": 2, "Lima": 4, None: 8}
    sales_df = make_dataframe(
        spark,
        "dm_venta",
        [
            make_sale(direccion=division, caja_fisica=n)
            for division, n in cases_by_division.items()
        ],
    )
    report = monthly_brand_pack_report(
        spark, {**tables, "dm_venta": sales_df}, scope=Scope(division=divisions)
    )
    assert_rows_equal(report.agg(F.sum("CF")), [(cases,)])


@pytest.mark.parametrize(
    ("view", "expected"),
    [
        (ReportView(movements="sales"), [("G0", "C0", 10), ("G0", "C1", 10)]),
        (ReportView(customers="newest"), [("G0", "C1", 10), ("G0", "C1", -2)]),
        (ReportView(customers="newest", movements="netted"), [("G0", "C1", 8)]),
        (ReportView(customers="monthly"), [("G0", "January", 10), ("G0", None, -2)]),
        (ReportView("historia", "newest"), [("H", "C1", 100)]),
        (ReportView("current", "monthly", "sales"), [("G1", "January", 110)]),
    ],
)
def test_report_views_for_reassigned_customer(large_spark, view, expected):
    division = Scope.division
    tables = source(
        large_spark,
        dm_venta=[
            make_sale(caja_fisica=10),
            make_sale(caja_fisica=-2, agrupador="Nota De Crédito", mes="202602"),
            make_sale(
                caja_fisica=100,
                direccion="Sur",
                direccion_historia=division,
                gerencia_historia="H",
            ),
        ],
        dm_cliente=[
            CUSTOMER | {"direccion": division},
            CUSTOMER | {"mes": "202501", "centro": "C0"},
        ],
        dm_cliente_mensual=[CUSTOMER | {"mes": "202601", "centro": "January"}] * 2,
        dm_material=[],
        revenue_maestro_sku=[],
    )
    report = monthly_brand_pack_report(large_spark, tables, view=view)
    assert_rows_equal(report.select("gerencia", "centro", "CF"), expected)
    assert_rows_equal(
        daily_grain_count(large_spark, tables, view=view), [(len(expected),)]
    )


@pytest.mark.parametrize(
    "period", [{"start": None}, {"end": None}, {"end": date(2024, 1, 1)}]
)
def test_rejects_missing_or_reversed_period(period):
    with pytest.raises(ValueError, match="period"):
        Scope(**period)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("dm_venta", "estratificacion"),
        ("dm_venta", "cliente_id"),
        ("dm_venta", "excise"),
        ("dm_cliente", "centro"),
        ("dm_material", "nombre"),
        ("revenue_maestro_sku", "ms_ss"),
    ],
)
def test_schema_error_names_missing_column(spark, tables, table, column):
    with pytest.raises(SchemaError, match=column):
        monthly_brand_pack_report(spark, {**tables, table: tables[table].drop(column)})


def test_accepts_spreadsheet_headers_in_sku_master(spark, tables):
    headers = {
        "agrupador_sku": "Agrupador (Sku)",
        "agrupador_tipo_2_0": "Agrupador (Tipo 2.0)",
    }
    sku_master_df = tables["revenue_maestro_sku"].withColumnsRenamed(headers)
    assert_rows_equal(
        monthly_brand_pack_report(
            spark, {**tables, "revenue_maestro_sku": sku_master_df}
        ),
        monthly_brand_pack_report(spark, tables),
    )


def test_custom_grain_reads_only_required_master_tables(spark, tables):
    required_tables = Tables(
        spark, {name: tables[name] for name in ("dm_venta", "revenue_maestro_sku")}
    )
    grain = {
        "Type 2.0": Dimension(SourceTable.SKU, "agrupador_tipo_2_0"),
        "year": Dimension(SourceTable.LINE, "fecha_venta", year_label),
    }
    assert_rows_equal(
        summarize(
            required_tables.sales, required_tables, grain, {"cases": "caja_fisica"}
        ),
        [("Can", "2025", 46), (None, "2026", 0), ("Can", "2027", 1)],
    )
