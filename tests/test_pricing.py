"""Test the price index, regression fits and discount arithmetic."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from casetally.plans.pricing import (
    discount_outliers,
    multilateral_price_index,
    porte_driver_fit,
    price_elasticity,
    price_volume_mix_bridge,
)
from tests.builders import make_sale, source
from tests.support import assert_rows_equal, connect_duckdb


def test_price_index_matches_iterative_reference(session, folder):
    rows_by_category = defaultdict(list)
    cursor = connect_duckdb(folder).execute("""
        SELECT estratificacion, material_id, strftime(fecha_venta, '%Y%m'),
            sum(caja_fisica)::DOUBLE, sum(gsi + descuento)::DOUBLE
        FROM dm_venta
        WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
          AND caja_fisica > 0 AND gsi + descuento > 0
        GROUP BY ALL
        """)
    for row in cursor.fetchall():
        if None not in row:
            rows_by_category[row[0]].append(row[1:])

    expected = []
    for category, rows in rows_by_category.items():
        by_product, by_month = defaultdict(list), defaultdict(list)
        for product, month, cases, value in rows:
            by_product[product].append((month, cases, value))
            by_month[month].append((product, cases, value))
        levels = dict.fromkeys(by_month, 1.0)
        for _ in range(20):
            base_prices = {
                product: sum(v / levels[m] for m, _, v in sales)
                / sum(q for _, q, _ in sales)
                for product, sales in by_product.items()
            }
            levels = {
                month: sum(v for _, _, v in sales)
                / sum(base_prices[p] * q for p, q, _ in sales)
                for month, sales in by_month.items()
            }
        base_level = levels[min(levels)]
        expected += [
            (category, m, len(by_month[m]), 100 * levels[m] / base_level)
            for m in levels
        ]
    assert_rows_equal(multilateral_price_index(session, folder), expected)


def test_price_index_is_unaffected_by_product_mix_shift(spark):
    sales = [
        make_sale(
            fecha_venta=day, material_id=price, caja_fisica=cases, gsi=price * cases
        )
        for day, quantities in {"2026-01-05": (9, 1), "2026-02-05": (1, 9)}.items()
        for price, cases in zip((10, 90), quantities)
    ]
    index_df = multilateral_price_index(spark, source(spark, dm_venta=sales))
    assert_rows_equal(
        index_df.select("sale_month", "price_index"),
        [("202601", 100.0), ("202602", 100.0)],
    )


def test_porte_fit_matches_numpy(session, folder):
    rows_by_division = defaultdict(list)
    cursor = connect_duckdb(folder).execute(
        "SELECT direccion, 1, caja_fisica, hl, gsi + descuento, porte "
        "FROM dm_venta WHERE indicadores_comerciales = 1"
    )
    for row in cursor.fetchall():
        if None not in row:
            rows_by_division[row[0]].append(row[1:])
    expected = []
    for division, rows in rows_by_division.items():
        if len(rows) >= 100:
            values = np.array(rows, dtype=float)
            features, porte = values[:, :-1], values[:, -1]
            coefficients, (residual,), _, _ = np.linalg.lstsq(features, porte)
            r_squared = 1 - residual / (porte.var() * len(rows))
            expected.append(
                (division, len(rows), *coefficients.tolist(), float(r_squared))
            )
    assert expected
    assert_rows_equal(porte_driver_fit(session, folder), expected)


def test_porte_fit_distinguishes_exact_from_near_collinearity(spark):
    def make_division_sales(name, hl, porte=lambda n: 3 + 2 * n, count=100):
        return [
            make_sale(
                direccion=name,
                caja_fisica=n,
                hl=hl(n),
                gsi=10**9 + n * n,
                porte=porte(n),
            )
            for n in range(count)
        ]

    hl_per_case = Decimal("0.0744")
    sales = [
        *make_division_sales("dependent", lambda n: n * hl_per_case),
        *make_division_sales(
            "nearly", lambda n: n * hl_per_case + Decimal("0.0001") * (n == 7)
        ),
        *make_division_sales("constant", lambda n: n % 7, lambda n: "0.1"),
        *make_division_sales("too small", lambda n: n % 7, lambda n: n, count=99),
    ]
    assert_rows_equal(
        porte_driver_fit(spark, source(spark, dm_venta=sales)),
        [
            ("dependent", 100, *[None] * 5),
            ("nearly", 100, 3.0, 2.0, 0.0, 0.0, 1.0),
            ("constant", 100, *[None] * 5),
        ],
    )


def test_elasticity_controls_for_customer_fixed_effects(spark):
    sales = [
        make_sale(
            cliente_id=customer,
            caja_fisica=size * cases,
            gsi=size * cases * markup * price,
        )
        for customer, (size, markup) in enumerate([(1, 10), (500, 9)])
        for price, cases in [(1, 4), (2, 1)]
    ]
    assert_rows_equal(
        price_elasticity(spark, source(spark, dm_venta=sales)), [(1, 4, 2, -2.0)]
    )


def test_bridge_separates_price_volume_mix_and_portfolio(spark):
    sales = [
        make_sale(
            fecha_venta=f"{year}-05-01",
            material_id=product,
            caja_fisica=cases,
            nr=revenue,
        )
        for year, product, cases, revenue in [
            (2025, 1, 10, 100),
            (2025, 2, 10, 300),
            (2026, 1, 10, 110),
            (2026, 2, 20, 600),
            (2026, 3, 1, 7),
        ]
    ]
    assert_rows_equal(
        price_volume_mix_bridge(spark, source(spark, dm_venta=sales)),
        [("G0", "Cervezas", 400, 717, 10.0, 200.0, 100.0, 7)],
    )


@pytest.mark.parametrize(
    ("gross", "discount", "basis_points"),
    [
        ("20000", "-4001", 2001),
        ("20000", "-4000.9999", None),
        ("2", "-0.4011", 2006),
        ("20000000000000", "-4001000000000", 2001),
        ("20000000000000.0001", "-4001000000000", None),
        ("0.0003", "-12345678901.2345", 411522630041150000),
    ],
)
def test_discounts_round_exactly_to_nearest_basis_point(
    spark, gross, discount, basis_points
):
    sales = [make_sale(), make_sale(gsi=gross, descuento=discount)]
    outliers_df = discount_outliers(spark, source(spark, dm_venta=sales))
    assert_rows_equal(
        outliers_df.select("discount_bp"), [(basis_points,)] if basis_points else []
    )
