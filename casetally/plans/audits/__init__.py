"""Data quality checks and audits of undocumented data semantics."""

from casetally.plans.audits.anomalies import daily_billing_anomalies
from casetally.plans.audits.discovery import (
    discover_foreign_keys,
    discover_join_keys,
    discover_line_keys,
    explain_near_keys,
)
from casetally.plans.audits.hierarchy import audit_customer_hierarchy
from casetally.plans.audits.keys import (
    audit_customer_grain,
    audit_duplicate_keys,
    audit_join_coverage,
    audit_report_inflation,
    profile_tables,
)
from casetally.plans.audits.lateness import late_billing_restatement
from casetally.plans.audits.lines import (
    audit_credit_note_types,
    audit_freshness,
    audit_month_key,
    audit_net_revenue,
    audit_value_domain,
    misfiled_lines,
    unbalanced_lines,
)
from casetally.plans.audits.masters import (
    audit_product_masters,
    audit_sales_outside_validity,
    audit_unclassified_skus,
)
from casetally.plans.audits.meanings import (
    audit_amount_formulas,
    audit_unit_conversion,
    audit_week_calendar,
)
from casetally.plans.audits.sampling import sample_documents_for_audit
from casetally.plans.audits.territory import (
    audit_territory_against_snapshots,
    audit_territory_variants,
)

__all__ = [
    "audit_amount_formulas",
    "audit_credit_note_types",
    "audit_customer_grain",
    "audit_customer_hierarchy",
    "audit_duplicate_keys",
    "audit_freshness",
    "audit_join_coverage",
    "audit_month_key",
    "audit_net_revenue",
    "audit_product_masters",
    "audit_report_inflation",
    "audit_sales_outside_validity",
    "audit_territory_against_snapshots",
    "audit_territory_variants",
    "audit_unclassified_skus",
    "audit_unit_conversion",
    "audit_value_domain",
    "audit_week_calendar",
    "daily_billing_anomalies",
    "discover_foreign_keys",
    "discover_join_keys",
    "discover_line_keys",
    "explain_near_keys",
    "late_billing_restatement",
    "misfiled_lines",
    "profile_tables",
    "sample_documents_for_audit",
    "unbalanced_lines",
]
