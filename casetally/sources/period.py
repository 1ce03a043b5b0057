"""Date and month filters that limit how much billing history a job reads."""

import re
from dataclasses import dataclass
from datetime import date
from typing import Annotated, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Marks an option, as in `PerRun[date]`, whose default is only an example. A scheduled job using
# the default would process the same day on every run, so the CLI requires an explicit value.
PER_RUN = "per run"
PerRun = Annotated[TypeVar("Value"), PER_RUN]


def validate_month(month: str) -> None:
    """Require yyyyMM format, since any other would compare incorrectly with stored months."""
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a month written as yyyyMM")


@dataclass(frozen=True)
class Period:
    """Inclusive bounds on the lines to read. With no bounds, the full history is read.

    Attributes:
        start: First sale date. Date bounds allow data skipping based on file statistics.
        end: Last sale date.
        first_month: First stored month, as yyyyMM. Month bounds allow partition pruning on a fact
            table partitioned by month. A late-arriving line may be stored under a later month than
            its sale month.
        last_month: Last stored month.
    """

    start: date | None = None
    end: date | None = None
    first_month: str | None = None
    last_month: str | None = None

    def __post_init__(self):
        for month in (self.first_month, self.last_month):
            if month is not None:
                validate_month(month)
        for lower, upper in (
            (self.start, self.end),
            (self.first_month, self.last_month),
        ):
            if lower and upper and lower > upper:
                raise ValueError(
                    f"The period starts at {lower}, after its end at {upper}"
                )

    def select(self, sales: DataFrame) -> DataFrame:
        """Filter lines to the period. A bound also excludes lines where its column is null."""
        for column, lower, upper in (
            ("fecha_venta", self.start, self.end),
            ("mes", self.first_month, self.last_month),
        ):
            sales = sales.filter(col(column) >= lower) if lower else sales
            sales = sales.filter(col(column) <= upper) if upper else sales
        return sales


ALL_TIME = Period()
