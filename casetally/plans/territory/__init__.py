"""Sales attribution for territories that change over time."""

from casetally.plans.territory.attribution import (
    sales_by_snapshot_of_month,
    sales_by_territory_basis,
    sales_under_fixed_structure,
    territory_transfer_matrix,
)
from casetally.plans.territory.history import (
    comparable_zone_groups,
    customer_territory_history,
)

__all__ = [
    "comparable_zone_groups",
    "customer_territory_history",
    "sales_by_snapshot_of_month",
    "sales_by_territory_basis",
    "sales_under_fixed_structure",
    "territory_transfer_matrix",
]
