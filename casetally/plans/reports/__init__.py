"""Sales reports: the brand and pack report, and totals by period and attribute."""

from casetally.plans.reports.attributes import (
    brand_pack_totals,
    sales_by_customer_attribute,
    sales_by_product_attribute,
    sales_hierarchy_rollup,
    sku_worksheet,
)
from casetally.plans.reports.brand_pack import (
    brand_pack_lines,
    daily_brand_pack_report,
    daily_grain_count,
    monthly_brand_pack_report,
    monthly_grain_count,
    reconciled_brand_pack_report,
)
from casetally.plans.reports.drivers import revenue_change_drivers
from casetally.plans.reports.periods import (
    month_to_date_pace,
    sales_by_day_of_month,
    sales_by_month_of_year,
    sales_by_week,
    sales_by_year,
)
from casetally.plans.reports.totals import (
    customer_material_month,
    customer_totals_in_classes,
    discount_breakdown,
    excluded_lines_summary,
    net_of_credit_notes,
    plain_sales_summary,
    revenue_totals,
    sales_by_document_class,
    sum_extended_measures,
    volume_totals,
)

__all__ = [
    "brand_pack_lines",
    "brand_pack_totals",
    "customer_material_month",
    "customer_totals_in_classes",
    "daily_brand_pack_report",
    "daily_grain_count",
    "discount_breakdown",
    "excluded_lines_summary",
    "month_to_date_pace",
    "monthly_brand_pack_report",
    "monthly_grain_count",
    "net_of_credit_notes",
    "plain_sales_summary",
    "reconciled_brand_pack_report",
    "revenue_change_drivers",
    "revenue_totals",
    "sales_by_customer_attribute",
    "sales_by_day_of_month",
    "sales_by_document_class",
    "sales_by_month_of_year",
    "sales_by_product_attribute",
    "sales_by_week",
    "sales_by_year",
    "sales_hierarchy_rollup",
    "sku_worksheet",
    "sum_extended_measures",
    "volume_totals",
]
