"""Check hand-computed results for a small star schema with null keys and duplicate master rows."""

from datetime import date

import pytest

from casetally import Tables
from casetally.operators import aggregates
from casetally.operators.audits import audit_customer_grain, audit_value_domain
from casetally.operators.star import star_join
from casetally.plans import audits
from tests.builders import make_sale, source
from tests.support import assert_rows_equal

JANUARY, FEBRUARY = "202601", "202602"
# Each sales line's net revenue is a distinct power of two, so a total identifies the lines it includes.
SALES = [
    make_sale(
        nr=1,
        hl=2,
        caja_fisica=4,
        descuento=-20,
        semana=3,
        semana_dia=4,
        porte=6,
        maco=5,
    ),
    make_sale(
        nr=2,
        numero_documento_venta=2,
        semana=3,
        semana_dia=4,
        maco=-2,
        estado_venta="Anulado",
    ),
    make_sale(
        nr=4, cliente_id=None, material_id=2, semana=3, porte=4, agrupador="VENTA"
    ),
    make_sale(
        nr=8,
        cliente_id=9,
        material_id=None,
        fecha_venta="2026-02-01",
        caja_fisica=0,
        hl=None,
    ),
    make_sale(
        nr=16, cliente_id=2, material_id=2, fecha_venta=None, semana=53, agrupador=None
    ),
]
CUSTOMERS = [
    {"cliente_id": 1, "mes": "202512", "canal": "Old"},
    {"cliente_id": 1, "mes": JANUARY, "canal": "Bar"},
    *[{"cliente_id": 2, "mes": JANUARY, "canal": "Bar", "puntos": 7}] * 3,
    {"cliente_id": 3, "mes": JANUARY, "canal": "Idle"},
]
MATERIALS = [
    {"material_id": 1, "nombre": "Lager", "familia": "Beer"},
    {"material_id": 2, "nombre": "Still"},
]
SKU_CLASSIFICATIONS = [
    {"sku": 1, "ms_ss": "SS"},
    {"sku": 1, "ms_ss": "MS"},
    {"sku": None, "ms_ss": "SS"},
]


@pytest.fixture(scope="module")
def star(spark):
    masters = {
        "dm_cliente": CUSTOMERS,
        "dm_material": MATERIALS,
        "revenue_maestro_sku": SKU_CLASSIFICATIONS,
    }
    return source(spark, dm_venta=SALES, **masters)


@pytest.fixture(scope="module")
def tables(spark, star):
    return Tables(spark, star)


def test_star_join_fans_out_on_duplicate_keys_and_does_not_match_null_keys(tables):
    assert_rows_equal(
        star_join(tables).select("nr", "cliente_canal", "material_nombre", "sku_ms_ss"),
        [
            (1, "Old", "Lager", "SS"),
            (1, "Old", "Lager", "MS"),
            (1, "Bar", "Lager", "SS"),
            (1, "Bar", "Lager", "MS"),
            (2, "Old", "Lager", "SS"),
            (2, "Old", "Lager", "MS"),
            (2, "Bar", "Lager", "SS"),
            (2, "Bar", "Lager", "MS"),
            (4, None, "Still", None),
            (8, None, None, None),
            *[(16, "Bar", "Still", None)] * 3,
        ],
    )


def test_totals_by_customer_product_and_month(tables):
    totals = aggregates.customer_material_month(tables.sales)
    assert_rows_equal(
        totals.drop("caja_equivalente", "excise"),
        [
            (1, 1, JANUARY, 2, 2, 3, 5, 200, -20, 3),
            (None, 2, JANUARY, 1, 1, 1, 1, 100, 0, 4),
            (9, None, FEBRUARY, 1, 1, None, 0, 100, 0, 8),
            (2, 2, None, 1, 1, 1, 1, 100, 0, 16),
        ],
    )


def test_extended_measures_preserve_signs_and_sum_to_null_when_all_null(tables):
    assert_rows_equal(
        aggregates.sum_extended_measures(
            tables.sales, ["material_id"], ["porte", "maco"]
        ),
        [(1, 2, 6, 3), (2, 2, 4, None), (None, 1, None, None)],
    )


def test_customer_attributes_use_latest_record_without_fan_out(tables):
    assert_rows_equal(
        aggregates.sales_by_customer_attribute(
            tables.sales, tables.customers, ["canal", "puntos"]
        ),
        [
            ("canal", "Bar", JANUARY, 2, 1, 3, 3),
            ("canal", None, JANUARY, 1, 0, 1, 4),
            ("canal", None, FEBRUARY, 1, 1, None, 8),
            ("canal", "Bar", None, 1, 1, 1, 16),
            ("puntos", None, JANUARY, 3, 1, 4, 7),
            ("puntos", None, FEBRUARY, 1, 1, None, 8),
            ("puntos", "7", None, 1, 1, 1, 16),
        ],
    )


def test_product_with_conflicting_classifications_counts_once_under_min_value(tables):
    totals = aggregates.sales_by_product_attribute(
        tables.sales, tables.materials, tables.sku_master, ["familia"], ["ms_ss"]
    )
    assert_rows_equal(
        totals,
        [
            ("familia", "Beer", JANUARY, 2, 3, 5, 3),
            ("familia", None, JANUARY, 1, 1, 1, 4),
            ("familia", None, FEBRUARY, 1, None, 0, 8),
            ("familia", None, None, 1, 1, 1, 16),
            ("ms_ss", "MS", JANUARY, 2, 3, 5, 3),
            ("ms_ss", None, JANUARY, 1, 1, 1, 4),
            ("ms_ss", None, FEBRUARY, 1, None, 0, 8),
            ("ms_ss", None, None, 1, 1, 1, 16),
        ],
    )


def test_sales_by_week_uses_stored_week_columns(tables):
    assert_rows_equal(
        aggregates.sales_by_week(tables.sales),
        [
            ("2026", 3, 4, 2, 3, 5, 3),
            ("2026", 3, None, 1, 1, 1, 4),
            ("2026", None, None, 1, None, 0, 8),
            (None, 53, None, 1, 1, 1, 16),
        ],
    )


def test_porte_and_price_per_case_are_ratios_of_sums(tables):
    assert_rows_equal(
        aggregates.compare_porte_to_price(tables.sales, ["material_id"]),
        [
            (1, 2, 1, 6, 5, 1.2, 36.0),
            (2, 2, 1, 4, 2, 2.0, 100.0),
            (None, 1, 1, None, 0, None, None),
        ],
    )


def test_customer_grain_audit_classifies_history_duplicated_and_single_keys(spark):
    null_id_customers = [
        {"cliente_id": None, "mes": month} for month in ("202511", "202512", JANUARY)
    ]
    assert_rows_equal(
        audit_customer_grain(
            source(spark, dm_cliente=CUSTOMERS + null_id_customers)["dm_cliente"]
        ),
        [("history", 2, 5, 3, 3), ("duplicated", 1, 3, 3, 1), ("single", 1, 1, 1, 1)],
    )


def test_unclassified_sku_audit_ignores_null_skus_and_null_material_ids(spark, star):
    sale_date = date(2026, 1, 15)
    assert_rows_equal(
        audits.audit_unclassified_skus(spark, star),
        [(2, "Still", 2, 2, 20, sale_date, sale_date)],
    )


def test_value_domain_audit_requires_exact_match_with_documented_codes(tables):
    assert_rows_equal(
        audit_value_domain(
            tables.sales, {"agrupador": ["Venta"], "estado_venta": None}
        ),
        [
            ("agrupador", "Venta", 3, True),
            ("agrupador", "VENTA", 1, False),
            ("agrupador", None, 1, False),
            ("estado_venta", "Anulado", 1, None),
            ("estado_venta", None, 4, None),
        ],
    )


def test_territory_audit_counts_area_or_division_mismatches_with_null_safe_equality(
    spark,
):
    def make_territory_sale(
        hl: int, customer_id: int | None, historia: tuple, venta: tuple
    ) -> dict:
        columns = (
            "direccion_historia",
            "gerencia_historia",
            "direccion_venta",
            "gerencia_venta",
        )
        variants = dict(zip(columns, historia + venta, strict=True))
        return make_sale(
            hl=hl, cliente_id=customer_id, direccion="N", gerencia="N1", **variants
        )

    sales = [
        make_territory_sale(1, 1, ("N", "N1"), ("N", "N2")),
        make_territory_sale(2, None, ("S", "N1"), (None, None)),
    ]
    customers = [{"cliente_id": 1, "mes": "202512", "direccion": "S", "gerencia": "S1"}]
    customers += [
        {"cliente_id": 1, "mes": JANUARY, "direccion": "N", "gerencia": "N2"}
    ] * 2
    assert_rows_equal(
        audits.audit_territory_variants(
            spark, source(spark, dm_venta=sales, dm_cliente=customers)
        ),
        [
            (JANUARY, "at_sale", "current", 2, 2, 1, 3),
            (JANUARY, "at_sale", "historia", 2, 1, 1, 2),
            (JANUARY, "at_sale", "venta", 2, 2, 1, 3),
            (JANUARY, "current", "historia", 2, 2, 1, 3),
            (JANUARY, "current", "venta", 2, 0, 0, 0),
            (JANUARY, "historia", "venta", 2, 2, 1, 3),
        ],
    )
