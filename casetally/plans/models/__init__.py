"""Jobs that fit models to sales history."""

from casetally.plans.models.forecast import volume_forecast
from casetally.plans.models.lapse import customer_lapse_scores
from casetally.plans.models.promotions import promotion_uplift
from casetally.plans.models.recommendations import sku_recommendations
from casetally.plans.models.segments import customer_mix_segments
from casetally.plans.models.sku_classes import suggest_sku_classes

__all__ = [
    "customer_lapse_scores",
    "customer_mix_segments",
    "promotion_uplift",
    "sku_recommendations",
    "suggest_sku_classes",
    "volume_forecast",
]
