"""Sums, ratios and prices per case.

Amounts are summed as exact decimals with their stored signs: discounts, excise and credit notes
are already negative. Ratios are doubles, and division by zero returns null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from casetally.functions.columns import ColumnOrName, as_column

TOTAL_TYPE = "decimal(28,4)"


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount` over rows matching `where`, returning null if there are no non-null values."""
    value = as_column(amount)
    return F.sum(value if where is None else when(where, value)).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount` over rows matching `where`, returning 0 if there are no non-null values."""
    return or_zero(total(amount, where))


def totals(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to the original column name."""
    return [total(name).alias(name) for name in names]


def or_zero(amount: ColumnOrName) -> Column:
    """Coalesce a null amount to 0."""
    return coalesce(as_column(amount), lit(0))


def count_lines_where(condition: Column) -> Column:
    """Count billing lines matching `condition` by summing the pre-aggregated `line_count`."""
    return or_zero(F.sum(when(condition, col("line_count"))))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the divisor is zero or either operand is null."""
    quotient = try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
    # Adding zero normalizes -0.0 to 0.0.
    return quotient + 0.0


def share_of_total(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part / whole`, or null unless `whole` is positive."""
    return when(as_column(whole) > 0, safe_divide(part, whole))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to [lower, upper]. Null maps to the lower bound."""
    return least(greatest(value, lit(lower)), lit(upper))


def zero_below(value: Column, tolerance: float) -> Column:
    """Replace values smaller in magnitude than `tolerance` with 0 to drop floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ptr_base(gross: ColumnOrName, cases: ColumnOrName) -> Column:
    """Return the gross price per case. Pass sums: averaging line prices overweights small lines."""
    return safe_divide(gross, cases)


def discount_per_case(discount: ColumnOrName, cases: ColumnOrName) -> Column:
    """Return the discount per case, which is negative like the stored discount."""
    return safe_divide(discount, cases)


def ptr_final(
    gross: ColumnOrName, discount: ColumnOrName, cases: ColumnOrName
) -> Column:
    """Return the price per case after discounts. Excise is not deducted."""
    return ptr_base(gross, cases) + discount_per_case(discount, cases)


def billed_value() -> Column:
    """Return the line amount billed to the retailer: gross sales after discounts."""
    return col("gsi") + col("descuento")


def net_revenue(
    gross: ColumnOrName, excise: ColumnOrName, discount: ColumnOrName
) -> Column:
    """Compute net revenue, or null if any input is null. Reports use the stored `nr` instead."""
    return as_column(gross) + as_column(excise) + as_column(discount)
