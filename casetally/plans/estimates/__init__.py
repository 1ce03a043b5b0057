"""Cardinality estimates and approximate aggregations."""

from casetally.plans.estimates.sketches import (
    approx_buyers_rollup,
    approx_grain_counts,
    approx_heavy_customer_skus,
    approx_order_size_percentiles,
    exact_grain_count,
)

__all__ = [
    "approx_buyers_rollup",
    "approx_grain_counts",
    "approx_heavy_customer_skus",
    "approx_order_size_percentiles",
    "exact_grain_count",
]
