"""Table maintenance jobs.

Each job takes `store`, the directory containing its tables. It defaults to a new directory under
`spark.checkpoint.dir`.
"""

from casetally.plans.upkeep.closing import close_sales_period
from casetally.plans.upkeep.customers import upsert_customer_master
from casetally.plans.upkeep.deliveries import accept_sales_delivery
from casetally.plans.upkeep.export import export_sales_files
from casetally.plans.upkeep.extract import load_billing_extract
from casetally.plans.upkeep.fact import (
    dedupe_billing_lines,
    enrich_sales_lines,
    locate_sales_by_date,
    store_sales_by_month,
    verify_sales_copy,
)
from casetally.plans.upkeep.labels import standardize_billing_labels
from casetally.plans.upkeep.mart import publish_customer_mart
from casetally.plans.upkeep.merge import merge_billing_changes
from casetally.plans.upkeep.republish import republish_report
from casetally.plans.upkeep.summary import refresh_monthly_summary

__all__ = [
    "accept_sales_delivery",
    "close_sales_period",
    "dedupe_billing_lines",
    "enrich_sales_lines",
    "export_sales_files",
    "load_billing_extract",
    "locate_sales_by_date",
    "merge_billing_changes",
    "publish_customer_mart",
    "refresh_monthly_summary",
    "republish_report",
    "standardize_billing_labels",
    "store_sales_by_month",
    "upsert_customer_master",
    "verify_sales_copy",
]
