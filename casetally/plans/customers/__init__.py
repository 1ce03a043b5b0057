"""Customer value, activity, credit and assortment."""

from casetally.plans.customers.activity import (
    customer_cohort_retention,
    customer_lifecycle,
    purchase_cadence,
    rolling_buyers,
)
from casetally.plans.customers.assortment import assortment_gaps
from casetally.plans.customers.credit import (
    credit_line_usage,
    credit_note_matching,
    receivables_cover,
)
from casetally.plans.customers.duplicates import match_duplicate_customers
from casetally.plans.customers.key_accounts import key_account_margin
from casetally.plans.customers.rankings import (
    customer_abc_classes,
    top_customers_per_area,
)

__all__ = [
    "assortment_gaps",
    "credit_line_usage",
    "credit_note_matching",
    "customer_abc_classes",
    "customer_cohort_retention",
    "customer_lifecycle",
    "key_account_margin",
    "match_duplicate_customers",
    "purchase_cadence",
    "receivables_cover",
    "rolling_buyers",
    "top_customers_per_area",
]
