"""Extracts of billing lines, customers and products for downstream use."""

from casetally.plans.extracts.customers import (
    all_customer_rows,
    customer_portfolios,
    open_accounts,
)
from casetally.plans.extracts.joined import (
    lines_with_customers,
    lines_with_masters,
    lines_with_materials,
    lines_with_sku_classes,
)
from casetally.plans.extracts.lines import (
    all_lines,
    lines_between_dates,
    lines_by_commercial_flag,
    lines_in_months,
    lines_in_scope,
    lines_in_statuses,
    lines_of_categories,
    lines_of_division,
)
from casetally.plans.extracts.products import all_products, all_sku_rows

__all__ = [
    "all_customer_rows",
    "all_lines",
    "all_products",
    "all_sku_rows",
    "customer_portfolios",
    "lines_between_dates",
    "lines_by_commercial_flag",
    "lines_in_months",
    "lines_in_scope",
    "lines_in_statuses",
    "lines_of_categories",
    "lines_of_division",
    "lines_with_customers",
    "lines_with_masters",
    "lines_with_materials",
    "lines_with_sku_classes",
    "open_accounts",
]
