"""Product analysis: brands, launches, baskets and the SKU classification."""

from casetally.plans.products.brands import (
    brand_coverage,
    brand_switching,
    brand_year_over_year,
    premium_multipack_mix,
)
from casetally.plans.products.combos import basket_sku_pairs, frequent_sku_combos
from casetally.plans.products.history import sku_classification_history
from casetally.plans.products.launches import innovation_launch_curve
from casetally.plans.products.overlap import brand_buyer_overlap
from casetally.plans.products.uploads import (
    check_sku_upload,
    sku_reclassification_impact,
)

__all__ = [
    "basket_sku_pairs",
    "brand_buyer_overlap",
    "brand_coverage",
    "brand_switching",
    "brand_year_over_year",
    "check_sku_upload",
    "frequent_sku_combos",
    "innovation_launch_curve",
    "premium_multipack_mix",
    "sku_classification_history",
    "sku_reclassification_impact",
]
