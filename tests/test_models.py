"""Tests for the ML jobs: holdout accuracy, absence of data leakage, and reproducibility."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casetally import Tables
from casetally.domain import BEVERAGES
from casetally.plans.models import (
    customer_lapse_scores,
    customer_mix_segments,
    promotion_uplift,
    sku_recommendations,
    suggest_sku_classes,
    volume_forecast,
)
from casetally.sources.tables import resolve_locations
from tests.builders import make_sale, read_rows, source, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    get_data_dir,
    connect_duckdb,
)

SALES_SUBQUERY = (
    "(SELECT * FROM dm_venta "
    "WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND cliente_id IS NOT NULL)"
)


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, awkward_folder):
    """Return the data directory; accuracy is meaningful on the largest dataset, not on edge cases."""
    return awkward_folder if request.param == "awkward" else get_data_dir("sf0.1")


@pytest.fixture
def has_patterns(folder, awkward_folder):
    return folder != awkward_folder


def test_forecast_beats_yearly_mean_baseline(session, folder, has_patterns):
    forecast = volume_forecast(session, folder)
    expected_sql = """
        SELECT direccion, estratificacion, sale_month,
            coalesce(sum(hl) FILTER (month = sale_month), 0) AS actual_hl,
            sum(hl) FILTER (month BETWEEN '202510' AND '202609') / 12 AS baseline_hl
        FROM (
            SELECT *, strftime(fecha_venta, '%Y%m') AS month,
                unnest(['202610', '202611', '202612']) AS sale_month
            FROM dm_venta
        )
        WHERE indicadores_comerciales = 1 AND direccion IS NOT NULL AND estratificacion IS NOT NULL
        GROUP BY ALL
        HAVING baseline_hl IS NOT NULL
    """
    assert_matches_sql(forecast.drop("forecast_hl"), expected_sql, folder)
    actual, baseline, predicted = np.array(
        [row[3:] for row in forecast.collect()], dtype=float
    ).T
    assert np.isfinite(predicted).all()
    assert (predicted >= 0).all()
    if has_patterns:
        assert abs(predicted - actual).sum() < 0.8 * abs(baseline - actual).sum()


@pytest.mark.parametrize("freak_volume", [0, 100_000])
def test_forecast_extrapolates_seasonality_and_trend(spark, freak_volume):
    seasonality = dict.fromkeys(range(1, 13), 10) | {11: 5, 12: 30}
    sales = [
        make_sale(fecha_venta=date(year + (month < 10), month, 5), hl=volume * factor)
        for year, factor in ((2024, 10), (2025, 11))
        for month, volume in seasonality.items()
    ]
    sales.append(make_sale(fecha_venta="2026-03-10", hl=freak_volume))
    forecast = volume_forecast(spark, source(spark, dm_venta=sales))
    expected = [("202610", 121.0), ("202611", 60.5), ("202612", 363.0)]
    assert_rows_equal(forecast.select("sale_month", "forecast_hl"), expected)


@pytest.mark.parametrize("growth", [0.2, 1.99, 2.01, 3.0])
def test_forecast_extrapolates_constant_growth_rate(spark, growth):
    sales = [
        make_sale(fecha_venta=date(year + (month < 10), month, 5), hl=volume)
        for year, volume in ((2024, 100), (2025, 100 * growth))
        for month in range(1, 13)
    ]
    forecast = volume_forecast(spark, source(spark, dm_venta=sales))
    assert_rows_equal(forecast.select("forecast_hl"), [(100 * growth**2,)] * 3)


def test_forecast_falls_back_to_monthly_mean_for_short_history(spark):
    sales = [
        make_sale(fecha_venta="2026-08-05", hl=4),
        make_sale(fecha_venta="2026-09-05", hl=8),
    ]
    forecast = volume_forecast(spark, source(spark, dm_venta=sales))
    assert_rows_equal(forecast.select("forecast_hl"), [(6.0,)] * 3)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_lapse_scores_beat_recency_baseline(session, folder, has_patterns):
    scores = customer_lapse_scores(session, folder)
    expected_sql = f"""
        SELECT cliente_id, min(age) FILTER (age >= 0) AS days_silent,
            count(*) FILTER (age BETWEEN -90 AND -1) = 0 AS lapsed
        FROM (SELECT cliente_id, DATE '2026-09-30' - fecha_venta AS age FROM {SALES_SUBQUERY})
        GROUP BY cliente_id
        HAVING days_silent <= 179
    """
    assert_matches_sql(scores.drop("lapse_score"), expected_sql, folder)
    pdf = scores.toPandas()
    assert pdf.lapse_score.between(0, 1).all()
    if has_patterns:
        baseline_auc = roc_auc(pdf.days_silent, pdf.lapsed)
        assert roc_auc(pdf.lapse_score, pdf.lapsed) >= baseline_auc + 0.02
        assert pdf.lapse_score.mean() == pytest.approx(pdf.lapsed.mean(), abs=0.05)


def test_lapse_scores_without_training_history(spark):
    days = {1: [1], 2: [1, 8, 15, 22, 29]}
    sales = [
        make_sale(cliente_id=customer, fecha_venta=date(2026, 9, d))
        for customer in days
        for d in days[customer]
    ]
    scores = collect_by_key(
        customer_lapse_scores(spark, source(spark, dm_venta=sales)), "cliente_id"
    )
    assert 0 < scores[2].lapse_score < scores[1].lapse_score < 1


def test_recommendations_beat_popularity_baseline(session, folder, has_patterns):
    purchase_history = defaultdict(set)
    holdout_pairs = set()
    pairs = connect_duckdb(folder).execute(
        f"SELECT cliente_id, material_id, min(fecha_venta) FROM {SALES_SUBQUERY} GROUP BY ALL"
    )
    for customer, product, first_purchase in (
        row for row in pairs.fetchall() if None not in row
    ):
        if first_purchase <= date(2026, 6, 30):
            purchase_history[customer].add(product)
        else:
            holdout_pairs.add((customer, product))
    buyer_counts = Counter(
        product for products in purchase_history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs = collect_by_key(sku_recommendations(session, folder), "cliente_id", "place")
    baseline_hits = expected_count = 0
    for customer, products in purchase_history.items():
        candidates = [product for product in best_sellers if product not in products]
        baseline_hits += sum(
            (customer, product) in holdout_pairs for product in candidates[:5]
        )
        customer_recs = [
            recs[customer, rank] for rank in range(1, len(candidates[:5]) + 1)
        ]
        expected_count += len(customer_recs)
        assert len({row.material_id for row in customer_recs} & set(candidates)) == len(
            customer_recs
        )
        assert all(
            row.bought_later == ((customer, row.material_id) in holdout_pairs)
            for row in customer_recs
        )
    assert len(recs) == expected_count
    if has_patterns:
        assert sum(row.bought_later for row in recs.values()) >= 1.05 * baseline_hits


def assert_segments_converged(pdf: pd.DataFrame, num_segments: int):
    shares = pdf.filter(like="share_")
    centroids = shares.groupby(pdf.segment).mean()
    assert list(centroids.index) == list(range(num_segments))
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(pdf)), pdf.segment]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert pdf.groupby(list(shares)).segment.nunique().max() == 1


def test_customers_are_assigned_to_nearest_centroid(session, folder):
    segments = customer_mix_segments(session, folder)
    share_exprs = ", ".join(
        f"coalesce(sum(hl) FILTER (estratificacion = '{category}'), 0) / sum(hl) AS {column}"
        for category, column in zip(BEVERAGES, segments.columns[1:])
    )
    expected_sql = (
        f"SELECT cliente_id, {share_exprs} FROM {SALES_SUBQUERY} "
        f"WHERE hl > 0 AND estratificacion IN {BEVERAGES} GROUP BY cliente_id"
    )
    assert_matches_sql(segments.drop("segment"), expected_sql, folder)
    assert_segments_converged(segments.toPandas(), 5)


@pytest.mark.parametrize("mixes", [1, 3, 5, 6])
def test_few_similar_mixes_produce_no_empty_segments(spark, mixes):
    beer = [make_sale(cliente_id=customer, hl=1000) for customer in range(200)]
    water = [
        make_sale(cliente_id=n, estratificacion="Agua", hl=n**4 / 10_000)
        for n in range(1, mixes)
    ]
    segments = customer_mix_segments(spark, source(spark, dm_venta=beer + water))
    assert_segments_converged(segments.toPandas(), min(mixes, 5))


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (volume_forecast, date(2026, 9, 30), "actual_hl"),
        (customer_lapse_scores, date(2026, 9, 30), "lapsed"),
        (sku_recommendations, date(2026, 6, 30), "bought_later"),
    ],
)
def test_predictions_do_not_depend_on_future_data_or_partitioning(
    spark, job, cutoff, outcome
):
    folder = get_data_dir("sf0.01")
    history_df = (
        Tables(spark, folder).sales.where(col("fecha_venta") <= cutoff).repartition(5)
    )
    assert_rows_equal(
        job(spark, {"dm_venta": history_df}).drop(outcome),
        job(spark, folder).drop(outcome),
    )


def test_segments_do_not_depend_on_partitioning(spark, large_spark):
    folder = get_data_dir("sf0.01")
    repartitioned = {"dm_venta": Tables(large_spark, folder).sales.repartition(5)}
    assert_rows_equal(
        customer_mix_segments(large_spark, repartitioned),
        customer_mix_segments(spark, folder),
    )


def test_suggested_classes_match_holdout_labels(spark):
    folder = get_data_dir("sf0.1")
    sku_master = {
        row["sku"]: row
        for row in read_rows(folder, "revenue_maestro_sku")
        if row["sku"]
    }
    holdout_skus = random.Random(1).sample(sorted(sku_master), len(sku_master) // 4)
    train_df = Tables(spark, folder).sku_master.where(~col("sku").isin(holdout_skus))
    hits_by_attribute = defaultdict(list)
    suggestions = suggest_sku_classes(
        spark, resolve_locations(folder) | {"revenue_maestro_sku": train_df}
    )
    for row in suggestions.collect():
        if label := sku_master.get(row.material_id, {}).get(row.attribute):
            hits_by_attribute[row.attribute].append(label == row.suggested_value)
    assert set(hits_by_attribute) == {"marca", "pack", "kpi_premium", "ms_ss"}
    accuracy = {
        attribute: np.mean(hits) for attribute, hits in hits_by_attribute.items()
    }
    assert min(accuracy.values()) >= 0.8, accuracy


def test_unclassified_products_get_suggestions_without_product_names(spark):
    def make_sku_row(sku, brand, premium):
        return {
            "sku": sku,
            "marca": brand,
            "pack": "Lata",
            "kpi_premium": premium,
            "ms_ss": "SS",
        }

    prices = {1: 100, 2: 100, 3: 100, 4: 300, 5: 300, 8: 300, None: 300}
    tables = source(
        spark,
        dm_venta=[
            *(
                make_sale(material_id=product, gsi=price)
                for product, price in prices.items()
            ),
            make_sale(material_id=9, cliente_id=None, estratificacion=None, hl=0),
        ],
        dm_material=[],
        revenue_maestro_sku=[
            *(make_sku_row(sku, "Plain", "Core") for sku in (1, 2, 3, None)),
            *(make_sku_row(sku, "Fine", "Premium") for sku in (4, 5, 5, 5)),
        ],
    )
    suggestions = suggest_sku_classes(spark, tables)
    assert suggestions.count() == 8
    brands = suggestions.where("attribute = 'marca'").select(
        "material_id", "suggested_value"
    )
    assert_rows_equal(brands, [(8, "Fine"), (9, "Plain")])


def test_new_brand_comes_from_product_master_and_known_brand_is_normalized(spark):
    brands = {1: "Lager", 2: "Lager", 3: "Stout", 4: "Stout", 8: "STOUT ", 9: "Novel"}
    tables = source(
        spark,
        dm_venta=[make_sale(material_id=product) for product in brands],
        dm_material=[
            {"material_id": product, "marca": brands[product]} for product in brands
        ],
        revenue_maestro_sku=[
            {"sku": sku, "marca": brands[sku]} for sku in (1, 2, 3, 4)
        ],
    )
    suggestions = suggest_sku_classes(spark, tables).select(
        "material_id", "suggested_value"
    )
    assert_rows_equal(suggestions, [(8, "Stout"), (9, "Novel")])


def simulate_market(
    own_effect: float,
    combo_effect: float,
    cross_effect: float,
    lag_effect: float,
    reach_effect: float,
):
    """Return synthetic sales rows with known effects, plus the true volume and margin uplift."""
    rng = np.random.default_rng(5)
    num_products = 6
    num_weeks = 100
    num_customers = 60
    seasonality = 1 + 0.4 * np.sin(np.arange(num_weeks) / 8)
    # Add confounding: promotions cluster in the high season, and large customers get more combos.
    is_promoted = rng.random((num_products, num_weeks)) < seasonality / 3
    discount_depth = rng.choice([0.1, 0.2], (num_products, num_weeks)) * is_promoted
    sales, volume_uplift, margin_uplift = [], 0.0, 0.0
    for product, week in np.ndindex(num_products, num_weeks):
        cross_discount = (
            discount_depth[:, week].sum() - discount_depth[product, week]
        ) / (num_products - 1)
        lag_discount = discount_depth[product, max(week - 8, 0) : week].sum() / 8
        for customer in range(num_customers):
            combo_discount = 0.05 * (rng.random() < customer / num_customers)
            baseline = (1 + customer / 5) * seasonality[week] * rng.lognormal(0, 0.05)
            discount = discount_depth[product, week]
            effect = (
                own_effect * discount
                + combo_effect * combo_discount
                + cross_effect * cross_discount
                + lag_effect * lag_discount
            )
            volume = baseline * np.exp(effect)
            purchase_draw = rng.random() / (0.45 * seasonality[week])
            if purchase_draw < 1:
                volume_uplift = volume_uplift - baseline
                margin_uplift = margin_uplift - 40 * baseline
            if purchase_draw < 1 + reach_effect * discount:
                margin = volume * (40 - 100 * (discount + combo_discount))
                volume_uplift = volume_uplift + volume
                margin_uplift = margin_uplift + margin
                sales.append(
                    make_sale(
                        cliente_id=customer,
                        material_id=product,
                        fecha_venta=date(2025, 1, 6) + timedelta(weeks=week),
                        hl=volume,
                        gsi=100 * volume,
                        descuento_promocion=-100 * volume * discount,
                        descuento_combo=-100 * volume * combo_discount,
                        maco=margin,
                    )
                )
    return sales, volume_uplift, margin_uplift


@pytest.mark.parametrize(
    "effects", [(0, 0, 0, 0, 0), (3, 2, -1, -1, 0), (0, 0, 0, 0, 2)]
)
def test_uplift_recovers_simulated_effects(spark, tmp_path, effects):
    sales, volume_uplift, margin_uplift = simulate_market(*effects)
    uplift = promotion_uplift(spark, write_tables(tmp_path, {"dm_venta": sales}))
    totals = (
        uplift.drop("ano", "categoria", "canal", "status")
        .toPandas()
        .astype(float)
        .sum()
    )
    assert totals.net_uplift_hl == pytest.approx(volume_uplift, abs=0.025 * totals.hl)
    assert totals.net_uplift_maco == pytest.approx(
        margin_uplift, abs=0.025 * 40 * totals.hl
    )
    for name, expected in (
        ("net_uplift_hl", volume_uplift),
        ("net_uplift_maco", margin_uplift),
    ):
        assert abs(totals[name] - expected) <= 2.5 * totals[f"{name}_se"]
        assert totals[name] == pytest.approx(expected, rel=0.25) or not any(effects)
    components = totals[
        ["promotion_hl", "combo_hl", "other_products_hl", "other_weeks_hl"]
    ]
    assert components.sum() == pytest.approx(totals.hl - totals.baseline_hl)
    own_effect, *other_effects, reach_effect = effects
    thresholded = components.where(components.abs() > 0.02 * totals.hl, 0)
    assert (
        np.sign(thresholded).tolist()
        == np.sign([own_effect + reach_effect, *other_effects]).tolist()
    )


def test_uplift_covers_all_valid_rows(session, folder):
    uplift = promotion_uplift(session, folder)
    expected_sql = (
        f"SELECT count(*) AS lines, sum(hl) AS hl FROM {SALES_SUBQUERY} "
        "WHERE hl > 0 AND gsi > 0 AND material_id IS NOT NULL AND fecha_venta IS NOT NULL"
    )
    totals = uplift.agg(F.sum("line_count").alias("lines"), F.sum("hl").alias("hl"))
    assert_matches_sql(totals, expected_sql, folder)
    pdf = uplift.toPandas()
    for name in ("baseline_hl", "net_uplift_hl", "net_uplift_hl_se"):
        assert (np.isfinite(pdf[name]) == (pdf.status == "estimated")).all()


def test_permuted_discounts_show_no_uplift(spark, tmp_path):
    sales, _, _ = simulate_market(3, 2, -1, -1, 0)
    discount_rates = {
        (row["material_id"], row["fecha_venta"]): row["descuento_promocion"]
        / row["gsi"]
        for row in sales
    }
    placebo_rates = dict(
        zip(
            discount_rates,
            random.Random(1).sample(list(discount_rates.values()), len(discount_rates)),
            strict=True,
        )
    )
    for row in sales:
        row["descuento_promocion"] = (
            row["gsi"] * placebo_rates[row["material_id"], row["fecha_venta"]]
        )
        row["descuento_combo"] = 0
    uplift = promotion_uplift(spark, write_tables(tmp_path, {"dm_venta": sales}))
    net_uplift, std_error, volume = (
        uplift.groupBy().sum("net_uplift_hl", "net_uplift_hl_se", "hl").first()
    )
    assert abs(net_uplift) <= 2 * std_error
    assert std_error < 0.1 * float(volume)


def test_uplift_fits_short_lived_products_and_flags_non_estimable_categories(
    spark, tmp_path
):
    sales, _, _ = simulate_market(3, 0, 0, 0, 0)
    for row in sales:
        row["material_id"] += 10 * (row["fecha_venta"].toordinal() // 70)
    for product, category, num_weeks in ((1, "Agua", 2), (2, "Maltas", 30)):
        days = (date(2025, 1, 6) + timedelta(weeks=week) for week in range(num_weeks))
        overrides = {
            "material_id": product,
            "estratificacion": category,
            "descuento_promocion": -10,
        }
        sales += [make_sale(fecha_venta=day, **overrides) for day in days]
    uplift = promotion_uplift(spark, write_tables(tmp_path, {"dm_venta": sales}))
    uplift = uplift.where("ano = '2025'")
    assert_rows_equal(
        uplift.select("categoria", "status", col("promotion_hl") > 0.1 * col("hl")),
        [
            ("Cervezas", "estimated", True),
            ("Agua", "too_few_weeks", None),
            ("Maltas", "no_variation", None),
        ],
    )
