"""Tests for ID bitmaps and their dense ID mapping, using Python sets as the reference."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from casetally.operators.bitmaps import build_id_bitmaps, count_pairwise_overlaps
from casetally.plans.products.overlap import BrandBuyerBitmaps
from casetally.sources.editions import VersionedStore
from casetally.sources.numbering import DenseIdMapping
from tests.builders import make_sale, source
from tests.stops import stopped_after
from tests.support import assert_rows_equal

BRANDS = [{"sku": 1, "marca": "A"}, {"sku": 2, "marca": "B"}]


def test_overlaps_match_python_sets_including_null_group(large_spark):
    rng, sets = random.Random(1), defaultdict(set)
    ids = [rng.randrange(-70_000, 70_000) for _ in range(60)]
    rows = [
        (rng.choice([None, "north"]), rng.choice("xyz"), rng.choice(ids))
        for _ in ids * 4
    ]
    for area, label, member_id in rows:
        sets[area, label].add(member_id)
    members_df = large_spark.createDataFrame(rows, "area string, label string, id long")
    assert_rows_equal(
        count_pairwise_overlaps(
            build_id_bitmaps(members_df, ["area", "label"], "id"), ["area"], "label"
        ),
        [
            (
                area,
                a,
                b,
                len(sets[area, a]),
                len(sets[area, b]),
                len(sets[area, a] & sets[area, b]),
            )
            for area in (None, "north")
            for a, b in combinations("xyz", 2)
        ],
    )


def test_dense_ids_are_contiguous_and_stable(large_spark, tmp_path):
    def assign_dense_ids(*ids: str | None):
        df = large_spark.createDataFrame(
            [(raw_id,) for raw_id in ids], "`the.id` string"
        )
        return DenseIdMapping(large_spark, str(tmp_path)).covering(df, "the.id")

    assert assign_dense_ids().isEmpty()
    assert_rows_equal(assign_dense_ids("q", None, "m", "q"), [("m", 1), ("q", 2)])
    with stopped_after(VersionedStore, "publish"):
        assign_dense_ids("z", "m", "a")
    assert_rows_equal(
        assign_dense_ids("z", "m", "a"), [("m", 1), ("q", 2), ("a", 3), ("z", 4)]
    )
    assert len(list(tmp_path.glob("edition-*"))) == 3


def test_sparse_customer_ids_share_one_bitmap_across_runs(spark, tmp_path):
    rng = random.Random(2)
    store_path = str(tmp_path / "buyers")
    customer_ids = [rng.getrandbits(63) for _ in range(300)]

    def make_source(sale_date: str, product_id: int, buyer_ids: list[int]):
        sales = [
            make_sale(
                fecha_venta=sale_date, material_id=product_id, cliente_id=buyer_id
            )
            for buyer_id in buyer_ids
        ]
        return source(spark, dm_venta=sales, revenue_maestro_sku=BRANDS)

    BrandBuyerBitmaps(spark, store_path).summarize(
        make_source("2026-01-05", 1, customer_ids[:200])
    )
    february_source = make_source("2026-02-05", 2, customer_ids[150:])
    bitmaps = BrandBuyerBitmaps(spark, store_path)
    bitmaps.summarize(february_source, "202602")
    assert bitmaps.months.read().count() == 2
    expected = [
        (period, "A", "B", 200, 150, 50, 300, 1 / 6) for period in ("2026", "all")
    ]
    assert_rows_equal(bitmaps.overlaps(), expected)

    bitmaps_without_mapping = BrandBuyerBitmaps(
        spark, str(tmp_path / "only-the-months")
    )
    bitmaps_without_mapping.months.append(bitmaps.months.read())
    with pytest.raises(ValueError, match="lack their numbering"):
        bitmaps_without_mapping.summarize(february_source, "202602")
