"""Control totals collected from rows as they are written, without an extra scan."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from casetally.domain import REVENUE_COLUMNS
from casetally.functions.amounts import net_revenue, total
from casetally.functions.columns import fingerprint
from casetally.sources.editions import JsonLog
from casetally.sources.schemas import AMOUNT_TYPE

REVENUE_TOLERANCE = Decimal("0.01")
CONTROLS_FOLDER = "_controls"


@dataclass(frozen=True)
class ControlExpectations:
    """Control totals declared by the sender, and a mismatch limit. Unset fields are not checked.

    Attributes:
        expected_lines: Number of lines sent.
        expected_nr: Total net revenue of those lines, or 0 if there is none.
        max_mismatched_lines: Maximum number of lines whose net revenue may differ from the sum of
            its components.
    """

    expected_lines: int | None = None
    expected_nr: Decimal | None = None
    max_mismatched_lines: int | None = None

    def failures(self, controls: Mapping) -> list[str]:
        """Check observed or logged `control_aggregates` and return a message for each failure."""
        line_count = controls["line_count"]
        mismatch_count = controls["mismatched_lines"]
        revenue = Decimal(controls["nr"] or 0)
        failures = []
        if self.expected_lines not in (None, line_count):
            failures.append(f"line_count is {line_count}, not {self.expected_lines}")
        if self.expected_nr not in (None, revenue):
            failures.append(f"nr is {revenue}, not {self.expected_nr}")
        if (
            self.max_mismatched_lines is not None
            and mismatch_count > self.max_mismatched_lines
        ):
            failures.append(
                f"mismatched_lines is {mismatch_count}, over {self.max_mismatched_lines}"
            )
        return failures


NO_EXPECTATIONS = ControlExpectations()


def open_control_log(spark: SparkSession, path: str) -> JsonLog:
    """Open the log of control totals for each write to a fact table, ordered oldest first."""
    return JsonLog(spark, f"{path}/{CONTROLS_FOLDER}")


def control_aggregates(columns: Collection[str]) -> list[Column]:
    """Build the control total aggregates for billing lines with the given columns.

    The aggregates are `line_count`, total `nr`, `mismatched_lines` (lines whose net revenue differs
    from the sum of its components) and `revenue_gap` (net revenue minus that sum, over those
    lines). Missing or unparseable amounts are treated as null.
    """
    column_names = {name.lower() for name in columns}
    gross, excise, discount, net = (
        (col(name) if name in column_names else lit(None)).try_cast(AMOUNT_TYPE)
        for name in REVENUE_COLUMNS
    )
    gap = net - net_revenue(gross, excise, discount)
    is_mismatched = F.abs(gap) > lit(REVENUE_TOLERANCE)
    return [
        count("*").alias("line_count"),
        total(net).alias("nr"),
        count_if(is_mismatched).alias("mismatched_lines"),
        total(gap, is_mismatched).alias("revenue_gap"),
    ]


def content_checksum(columns: Mapping[str, Column]) -> Column:
    """Build an order-independent checksum of the column names and rows, including duplicates."""
    names = sorted(columns)
    row_hash = fingerprint(lit(names), *map(columns.get, names))
    return F.sum(row_hash.cast("decimal(28,0)")).cast("string").alias("checksum")
