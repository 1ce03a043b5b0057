"""Per-case price analysis: levels, dispersion, changes and effects."""

from casetally.plans.pricing.decomposition import (
    multilateral_price_index,
    price_volume_mix_bridge,
)
from casetally.plans.pricing.fits import porte_driver_fit, price_elasticity
from casetally.plans.pricing.per_case import (
    compare_porte_to_price,
    discount_per_case_by_area,
    final_price_by_customer,
    gross_price_by_product,
)
from casetally.plans.pricing.spread import (
    discount_outliers,
    list_price_changes,
    price_corridor,
)

__all__ = [
    "compare_porte_to_price",
    "discount_outliers",
    "discount_per_case_by_area",
    "final_price_by_customer",
    "gross_price_by_product",
    "list_price_changes",
    "multilateral_price_index",
    "porte_driver_fit",
    "price_corridor",
    "price_elasticity",
    "price_volume_mix_bridge",
]
