"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import cbrt, col, date_add, floor, lit, when

from casetally.plans.estimates import (
    approx_buyers_rollup,
    approx_grain_counts,
    approx_heavy_customer_skus,
    approx_order_size_percentiles,
)
from casetally.plans.estimates.sketches import roll_up_buyers
from tests.builders import make_dataframe, make_sale
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    get_data_dir,
    connect_duckdb,
)


@pytest.fixture(scope="module")
def crowded_folder(spark, tmp_path_factory):
    """Write far more customers and orders than a sketch tracks exactly, with a few heavy hitters."""
    folder = tmp_path_factory.mktemp("crowded")
    row_id = col("id")
    template_df = make_dataframe(spark, "dm_venta", [make_sale()])
    defaults = template_df.first()
    constants = {
        name: lit(defaults[name]).cast(dtype) for name, dtype in template_df.dtypes
    }
    overrides = {
        "numero_documento_venta": floor(row_id / 3),
        "cliente_id": when(row_id % 4 == 0, -floor(cbrt(row_id))).otherwise(row_id),
        "fecha_venta": date_add(
            lit("2025-11-01").cast("date"), (row_id % 97).cast("int")
        ),
        "caja_fisica": (row_id * row_id % 9973 + 1).cast("decimal(18,4)"),
    }
    sales = (
        spark.range(0, 200_000, numPartitions=3)
        .withColumns(constants | overrides)
        .drop("id")
    )
    sales.write.parquet(f"{folder}/dm_venta.parquet")
    make_dataframe(spark, "dm_cliente", []).write.parquet(
        f"{folder}/dm_cliente.parquet"
    )
    return str(folder)


@pytest.fixture(params=["realistic", "awkward", "crowded"])
def folder(request):
    if request.param == "realistic":
        return get_data_dir("sf0.01")
    return request.getfixturevalue(f"{request.param}_folder")


def assert_counts(actual: dict, exact: list[tuple], estimate_col: str):
    assert set(actual) == {row[:2] for row in exact}
    for *key, line_count, distinct_count in exact:
        assert actual[tuple(key)].line_count == line_count
        assert actual[tuple(key)][estimate_col] == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )


def test_grain_counts(session, folder):
    product_keys = (
        "gerencia, unidad_negocio_revenue_1yp, agrupador, estratificacion, material_id"
    )
    month_keys = "year(fecha_venta), month(fecha_venta)"
    day_keys = "fecha_venta, semana"
    grains = {
        "sku_month": month_keys,
        "sku_day": day_keys,
        "customer_sku_month": f"{month_keys}, cliente_id",
        "customer_sku_day": f"{day_keys}, cliente_id",
    }
    sql = " UNION ALL ".join(
        f"SELECT direccion, '{name}', count(*), count(DISTINCT ({product_keys}, {keys})) "
        "FROM dm_venta WHERE indicadores_comerciales = 1 GROUP BY direccion"
        for name, keys in grains.items()
    )
    actual = collect_by_key(approx_grain_counts(session, folder), "direccion", "grain")
    assert_counts(
        actual, connect_duckdb(folder).execute(sql).fetchall(), "estimated_rows"
    )


def test_buyers_rollup_needs_only_stored_sketches(session, folder, tmp_path):
    exact = connect_duckdb(folder).execute("""
        SELECT material_id, period, count(*), count(DISTINCT cliente_id)
        FROM (
            SELECT *, unnest([strftime(fecha_venta, '%Y%m'), strftime(fecha_venta, '%Y'), 'all'])
                AS period
            FROM dm_venta
        )
        WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
          AND cliente_id IS NOT NULL AND material_id IS NOT NULL AND fecha_venta IS NOT NULL
        GROUP BY ALL
        """)
    sketch_path = str(tmp_path / "sketches")
    rollup = approx_buyers_rollup(session, folder, store=sketch_path)
    assert_counts(
        collect_by_key(rollup, "material_id", "period_label"),
        exact.fetchall(),
        "buyers",
    )
    assert_rows_equal(roll_up_buyers(session.read.parquet(sketch_path)), rollup)


def test_order_size_percentiles(session, folder):
    exact = connect_duckdb(folder).execute("""
        SELECT ano, canal, list(cases::DOUBLE ORDER BY cases)
        FROM (
            SELECT strftime(fecha_venta, '%Y') AS ano, canal, numero_documento_venta,
                sum(caja_fisica) AS cases
            FROM dm_venta
            LEFT JOIN (
                SELECT cliente_id, first(canal ORDER BY mes DESC) AS canal
                FROM dm_cliente GROUP BY cliente_id
            ) USING (cliente_id)
            WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
              AND fecha_venta IS NOT NULL AND caja_fisica > 0
            GROUP BY ALL
        )
        GROUP BY ALL
        """)
    groups = {(year, channel): sizes for year, channel, sizes in exact.fetchall()}
    actual = collect_by_key(
        approx_order_size_percentiles(session, folder), "ano", "canal"
    )
    assert set(actual) == set(groups)
    for key, sizes in groups.items():
        row = actual[key]
        rank_tolerance = 0.005 * len(sizes) + 1
        assert row.documents == len(sizes)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, size in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sizes)
                <= max_rank + rank_tolerance
            )


def test_customer_sku_heavy_hitters(session, folder):
    pairs = connect_duckdb(folder).execute(
        "SELECT cliente_id, material_id, count(*) FROM dm_venta GROUP BY ALL"
    )
    counts = {row[:2]: row[2] for row in pairs.fetchall() if None not in row}
    total_lines = sum(counts.values())
    actual = collect_by_key(
        approx_heavy_customer_skus(session, folder), "cliente_id", "material_id"
    )
    heavy_hitters = {
        pair for pair, count in counts.items() if count >= 0.001 * total_lines
    }
    assert heavy_hitters
    assert heavy_hitters <= set(actual)
    for pair, row in actual.items():
        assert row.total_lines == total_lines
        assert counts[pair] >= 0.0005 * total_lines
        assert abs(row.estimated_lines - counts[pair]) <= 0.0005 * total_lines
